WITH latest AS (
    SELECT experiment_id, max(event_date) AS last_event_date
    FROM ab_events
    WHERE variant IN ('control', 'treatment')
    GROUP BY ALL
)
SELECT experiment_id, n_control, n_treatment, converted_control, converted_treatment, last_event_date, z_statistic,
       p_value, significant
FROM z_tests
JOIN latest USING (experiment_id)
WHERE breakdown = 'experiment'
