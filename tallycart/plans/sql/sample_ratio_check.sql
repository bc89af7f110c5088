-- The chi-squared test of equal arms. With one degree of freedom its root is a normal value.
WITH tested AS (
    SELECT experiment_id, n_control, n_treatment, (n_control + n_treatment) / 2 AS expected,
           least(sqrt((pow(n_control - expected, 2) + pow(n_treatment - expected, 2)) / expected), 9) AS x,
           1 - sqrt(2 / pi()) * x * exp(-x * x / 2)
               * list_reduce(range(301, 1, -2)::DOUBLE[], lambda series, odd: 1 + series * x * x / odd, 1::DOUBLE) AS p
    FROM arm_counts
    WHERE breakdown = 'experiment' AND n_control + n_treatment > 0
)
SELECT experiment_id, n_control, n_treatment,
       round((n_treatment / (2 * expected))::DECIMAL(30, 12), 4)::DOUBLE AS treatment_share,
       round(abs(p), 6) AS p_value, p < 0.001 AS mismatch
FROM tested
