WITH states AS (
    SELECT customer_state AS state, count(*) AS exposures, count(*) FILTER (converted = 1) / count(*) AS base_rate,
           unnest([0.005, 0.01, 0.02]::DOUBLE[]) AS mde
    FROM ab_events
    JOIN customers USING (customer_id)
    WHERE variant = 'control'
    GROUP BY customer_state
), plans AS (
    SELECT *, unnest([0.01, 0.05, 0.1]::DOUBLE[]) AS alpha, 0.8::DOUBLE AS power,
           CASE WHEN base_rate + mde <= 1 THEN 2 * asin(sqrt(base_rate + mde)) - 2 * asin(sqrt(base_rate)) END AS h
    FROM states
)
SELECT state, mde, alpha, exposures, base_rate, ceil(2 * pow(shift / h, 2))::BIGINT AS min_sample_size,
       2 * min_sample_size AS total_users, round(h, 4) AS effect_size_h
FROM plans
JOIN normal_levels USING (alpha, power)
