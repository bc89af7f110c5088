WITH measured AS (
    SELECT feature, if(count(DISTINCT value) > 1 AND count(DISTINCT churned) > 1, corr(value, churned), NULL) AS r
    FROM feature_values
    JOIN customer_features USING (customer_id)
    GROUP BY ALL
)
SELECT feature, display_name, r AS correlation
FROM feature_names
LEFT JOIN measured USING (feature)
