-- One row per customer and model feature.
SELECT customer_id, feature, value
FROM (SELECT customer_id, COLUMNS(* EXCLUDE (customer_id))::DOUBLE FROM model_inputs)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id))))
