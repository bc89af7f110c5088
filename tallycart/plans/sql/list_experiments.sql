SELECT experiment_id
FROM ab_events
WHERE experiment_id IS NOT NULL
GROUP BY ALL
