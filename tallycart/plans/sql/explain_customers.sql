-- Shapley's formula, leaf by leaf, over every subset of the features on the way to the leaf.
WITH players AS (
    SELECT tree, leaf, leaf_value, feature, product(share) AS share, count(*) OVER (PARTITION BY tree, leaf) AS n,
           1 << (row_number() OVER (PARTITION BY tree, leaf ORDER BY feature) - 1) AS bit
    FROM leaf_paths
    WHERE feature IS NOT NULL
    GROUP BY tree, leaf, leaf_value, feature
), subsets AS (
    SELECT tree, leaf, n, known, leaf_value * product(if(known & bit = 0, share, 1)) AS worth
    FROM (SELECT *, unnest(range(1 << n)) AS known FROM players)
    GROUP BY tree, leaf, n, known, leaf_value
), terms AS (
    SELECT tree, leaf, feature, known, if(known & bit = 0, -worth, worth)
           * gamma(bit_count(known & ~bit) + 1) * gamma(n - bit_count(known & ~bit)) / gamma(n + 1) AS term
    FROM players
    JOIN subsets USING (tree, leaf, n)
), by_pattern AS (
    SELECT tree, leaf, failed, feature, sum(term) AS amount
    FROM (SELECT DISTINCT tree, leaf, failed FROM leaf_patterns)
    JOIN terms USING (tree, leaf)
    WHERE known & failed = 0
    GROUP BY ALL
), totals AS (
    SELECT customer_id, feature, sum(amount) AS amount
    FROM leaf_patterns
    JOIN by_pattern USING (tree, leaf, failed)
    GROUP BY ALL
)
SELECT customer_id, feature, value AS feature_value, coalesce(amount, 0) AS shap_value
FROM feature_values
LEFT JOIN totals USING (customer_id, feature)
