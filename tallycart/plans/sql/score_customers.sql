WITH RECURSIVE walk AS (
    SELECT customer_id, unnest((SELECT list(DISTINCT tree) FROM model_nodes)) AS tree, 0 AS node FROM customer_features
    UNION ALL
    SELECT customer_id, tree, if(value < threshold, yes_node, no_node)
    FROM walk
    JOIN model_nodes USING (tree, node)
    JOIN feature_values USING (customer_id, feature)
), scores AS (
    SELECT customer_id, 1 / (1 + exp(-sum(leaf_value))) AS p
    FROM walk
    JOIN model_nodes USING (tree, node)
    WHERE feature = 'leaf'
    GROUP BY ALL
)
SELECT customer_id, p AS churn_probability, (p > 0.5)::BIGINT AS predicted, churned AS actual,
       CASE WHEN p >= 0.65 THEN 'HIGH' WHEN p >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier
FROM scores
JOIN customer_features USING (customer_id)
