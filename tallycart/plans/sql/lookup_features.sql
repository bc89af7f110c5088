SELECT wanted.customer_id, inputs.customer_id IS NOT NULL AS found, inputs.* EXCLUDE (customer_id)
FROM (SELECT DISTINCT customer_id FROM api_requests WHERE endpoint = 'predict' AND customer_id IS NOT NULL) wanted
LEFT JOIN model_inputs inputs ON inputs.customer_id = wanted.customer_id
