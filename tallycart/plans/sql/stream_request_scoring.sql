SELECT date_trunc('hour', received_at) AS hour_start,
       if(customer_id IS NULL, 'invalid', coalesce(risk_tier, 'not_found')) AS outcome,
       count(*) AS requests, avg(churn_probability) AS avg_churn_probability
FROM (SELECT DISTINCT request_id, received_at, customer_id FROM api_requests WHERE endpoint = 'predict')
LEFT JOIN score_customers USING (customer_id)
GROUP BY ALL
