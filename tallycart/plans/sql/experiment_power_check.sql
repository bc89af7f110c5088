WITH sized AS (
    SELECT *, (SELECT shift FROM normal_levels WHERE alpha = 0.05 AND power = 0.8) AS shift,
           CASE WHEN pc <= 0.99 THEN 2 * asin(sqrt(pc + 0.01)) - 2 * asin(sqrt(pc)) END AS h
    FROM z_tests
    WHERE breakdown = 'experiment' AND n_control > 0
)
SELECT experiment_id, n_control, n_treatment, pc AS base_rate, ceil(2 * pow(shift / h, 2))::BIGINT AS min_sample_size,
       if(h IS NULL, NULL, greatest(min_sample_size - n_control, 0) + greatest(min_sample_size - n_treatment, 0))
           AS missing_exposures,
       missing_exposures = 0 AS enough
FROM sized
