SELECT experiment_id, state, n_control, n_treatment, cvr_control, cvr_treatment, z_statistic, p_value, significant
FROM z_tests
WHERE breakdown = 'state'
