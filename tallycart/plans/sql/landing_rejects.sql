SELECT line_id, target, reason
FROM screened_lines
WHERE reason IS NOT NULL
