WITH asked AS (
    SELECT DISTINCT request_id, experiment_id, coalesce(alpha, 0.05) AS alpha
    FROM api_requests
    WHERE endpoint = 'ab-test'
)
SELECT request_id, experiment_id,
       CASE WHEN experiment_id IS NULL OR NOT (alpha > 0 AND alpha < 1) THEN 'invalid'
            WHEN verdict IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       n_control, n_treatment, cvr_control, cvr_treatment, uplift_pct, z_statistic, p_value, significant, alpha,
       ci_lower, ci_upper, effect_size, verdict
FROM asked
LEFT JOIN experiment_results USING (experiment_id, alpha)
