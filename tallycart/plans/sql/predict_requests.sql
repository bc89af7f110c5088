SELECT request_id, r.customer_id,
       CASE WHEN r.customer_id IS NULL THEN 'invalid' WHEN risk_tier IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       round(churn_probability, 4) AS churn_probability, risk_tier,
       d1.feature AS driver_1, d1.shap_value AS shap_1, d1.direction AS direction_1,
       d2.feature AS driver_2, d2.shap_value AS shap_2, d2.direction AS direction_2,
       d3.feature AS driver_3, d3.shap_value AS shap_3, d3.direction AS direction_3
FROM (SELECT DISTINCT request_id, customer_id FROM api_requests WHERE endpoint = 'predict') r
LEFT JOIN score_customers s ON s.customer_id = r.customer_id
LEFT JOIN top_drivers d1 ON d1.customer_id = r.customer_id AND d1.position = 1
LEFT JOIN top_drivers d2 ON d2.customer_id = r.customer_id AND d2.position = 2
LEFT JOIN top_drivers d3 ON d3.customer_id = r.customer_id AND d3.position = 3
