-- One row per leaf of the stored model and split on the way to it.
WITH RECURSIVE steps AS (
    SELECT tree, node AS leaf, leaf_value, node, NULL::VARCHAR AS feature, NULL::DOUBLE AS threshold,
           NULL::BOOLEAN AS below, 1::DOUBLE AS share, cover
    FROM model_nodes
    WHERE feature = 'leaf'
    UNION ALL
    SELECT s.tree, s.leaf, s.leaf_value, n.node, n.feature, n.threshold, n.yes_node = s.node, s.cover / n.cover, n.cover
    FROM steps s
    JOIN model_nodes n ON n.tree = s.tree AND s.node IN (n.yes_node, n.no_node)
)
SELECT * FROM steps
