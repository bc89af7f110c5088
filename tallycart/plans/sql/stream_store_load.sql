SELECT target, row_key, min(line_id) AS line_id
FROM (SELECT target, f[1] AS row_key, line_id FROM screened_lines WHERE keyed AND reason IS NULL)
ANTI JOIN stored_keys USING (target, row_key)
GROUP BY ALL
