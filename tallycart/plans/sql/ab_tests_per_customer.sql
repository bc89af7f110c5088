SELECT experiment_id, n_mixed, n_control, n_treatment, converted_control, converted_treatment, z_statistic, p_value,
       significant
FROM z_tests
WHERE breakdown = 'customer'
