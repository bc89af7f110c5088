-- For each customer and leaf, a bit per feature on the way to the leaf: whether the customer fails one of its splits.
WITH numbered AS (
    SELECT *, 1 << (dense_rank() OVER (PARTITION BY tree, leaf ORDER BY feature) - 1) AS bit
    FROM leaf_paths
    WHERE feature IS NOT NULL
)
SELECT customer_id, tree, leaf, bit_or(if((value < threshold) = below, 0, bit)) AS failed
FROM numbered
JOIN feature_values USING (feature)
GROUP BY ALL
