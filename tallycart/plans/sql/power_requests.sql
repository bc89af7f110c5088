WITH asked AS (
    SELECT DISTINCT request_id, base_rate, mde, coalesce(alpha, 0.05) AS alpha, coalesce(power, 0.8) AS power
    FROM api_requests
    WHERE endpoint = 'power-analysis'
), sized AS (
    SELECT *, CASE WHEN base_rate BETWEEN 0 AND 1 AND base_rate + mde BETWEEN 0 AND 1 AND abs(mde) >= 0.000001
                        AND 0 < alpha AND alpha < power AND power < 1
                   THEN 2 * asin(sqrt(base_rate + mde)) - 2 * asin(sqrt(base_rate)) END AS h
    FROM asked
)
SELECT request_id, if(h IS NULL, 'invalid', 'ok') AS status, base_rate, mde, alpha, power,
       ceil(2 * pow(shift / h, 2))::BIGINT AS min_sample_size, 2 * min_sample_size AS total_users,
       round(h, 4) + 0 AS effect_size_h
FROM sized
LEFT JOIN normal_levels USING (alpha, power)
