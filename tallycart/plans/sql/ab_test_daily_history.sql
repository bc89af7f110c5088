SELECT experiment_id, day AS event_date, n_control, n_treatment, converted_control, converted_treatment, z_statistic,
       p_value
FROM z_tests
WHERE breakdown = 'day'
