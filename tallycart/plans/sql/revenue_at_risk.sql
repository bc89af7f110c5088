SELECT rfm_segment, risk_tier, count(*) AS customers, sum(s.monetary::DECIMAL(30, 2))::DOUBLE AS monetary,
       avg(churn_probability) AS avg_churn_probability, sum(churn_probability * s.monetary) AS revenue_at_risk
FROM score_customers
JOIN rfm_segments s USING (customer_id)
GROUP BY ALL
