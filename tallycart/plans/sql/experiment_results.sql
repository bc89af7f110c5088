-- Every experiment's full result at every significance level in use.
SELECT experiment_id, n_control, n_treatment, cvr_control, cvr_treatment,
       CASE WHEN pt IS NULL THEN NULL WHEN pc = 0 THEN 0
            ELSE round((100 * (pt - pc) / pc)::DECIMAL(30, 9), 2) END::DOUBLE AS uplift_pct,
       z_statistic, p_value, coalesce(p < alpha, false) AS significant, alpha,
       round(pt - pc - critical * error, 4) + 0 AS ci_lower, round(pt - pc + critical * error, 4) + 0 AS ci_upper,
       round(2 * asin(sqrt(pt)) - 2 * asin(sqrt(pc)), 4) + 0 AS effect_size,
       if(p < alpha, if(pt > pc, 'WINNER ✓', 'LOSER ✗'), 'NO DIFFERENCE') AS verdict
FROM (
    SELECT *, sqrt(pc * (1 - pc) / n_control + pt * (1 - pt) / n_treatment) AS error,
           unnest((SELECT list(DISTINCT {alpha: alpha, critical: critical}) FROM normal_levels), recursive := true)
    FROM z_tests
    WHERE breakdown = 'experiment'
)
