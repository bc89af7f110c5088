-- The exposures that the landing lines hold, without the ids that a load gives them.
SELECT line_id, f[1] AS experiment_id, f[2] AS variant, f[3] AS customer_id, f[4] AS event_type,
       f[5]::DATE AS event_date, coalesce(f[6]::INT, 0) AS converted
FROM screened_lines
WHERE target = 'ab_events' AND reason IS NULL
