WITH fates AS (
    SELECT target, reason, NOT keyed OR line_id IN (SELECT line_id FROM stream_store_load) AS fresh FROM screened_lines
)
SELECT table_name, row_count AS rows_before, count(*) FILTER (reason IS NULL AND fresh) AS inserted,
       count(*) FILTER (reason IS NULL AND NOT fresh) AS ignored, count(reason) AS rejected,
       row_count + inserted AS rows_after
FROM store_import
LEFT JOIN fates ON target = table_name
GROUP BY table_name, row_count
