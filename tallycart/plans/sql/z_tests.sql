-- The pooled test of each row of counts. The normal integral is its power series, which converges for every z.
WITH rates AS (
    SELECT *, converted_control / nullif(n_control, 0) AS pc, converted_treatment / nullif(n_treatment, 0) AS pt,
           (converted_control + converted_treatment) / nullif(n_control + n_treatment, 0) AS pooled,
           1 / nullif(n_control, 0) + 1 / nullif(n_treatment, 0) AS smallness,
           (pt - pc) / nullif(sqrt(pooled * (1 - pooled) * smallness), 0) AS z,
           if(abs(z) > 9, 9, abs(z)) AS x
    FROM arm_counts
)
SELECT *,
       1 - sqrt(2 / pi()) * x * exp(-x * x / 2)
           * list_reduce(range(301, 1, -2)::DOUBLE[], lambda series, odd: 1 + series * x * x / odd, 1::DOUBLE) AS p,
       round(pc::DECIMAL(30, 12), 4)::DOUBLE AS cvr_control, round(pt::DECIMAL(30, 12), 4)::DOUBLE AS cvr_treatment,
       round(z, 4) + 0 AS z_statistic, round(abs(p), 6) AS p_value, coalesce(p < 0.05, false) AS significant
FROM rates
