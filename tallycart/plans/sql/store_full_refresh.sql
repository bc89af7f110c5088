WITH counted AS (
    SELECT table_name, count(line_id) AS received, count(reason) AS rejected,
           count(DISTINCT if(keyed, f[1], line_id::VARCHAR)) FILTER (reason IS NULL) AS stored
    FROM store_import
    LEFT JOIN screened_lines ON target = table_name
    GROUP BY ALL
)
SELECT table_name, received, rejected, received - rejected - stored AS ignored, stored
FROM counted
