WITH unrounded AS (
    SELECT feature, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
           quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
           max(value) AS max
    FROM feature_values
    GROUP BY ALL
)
SELECT feature, coalesce(count, 0) AS count,
       round(COLUMNS(['mean', 'std', 'min', 'p25', 'p50', 'p75', 'max'])::DECIMAL(30, 9), 2)::DOUBLE
FROM feature_names
LEFT JOIN unrounded USING (feature)
