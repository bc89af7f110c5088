SELECT customer_id, frequency, monetary, recency_days, avg_order_value, customer_age_days,
       coalesce(avg_review_score, 3) AS avg_review_score, review_count,
       coalesce(late_delivery_rate, 0) AS late_delivery_rate, coalesce(avg_delivery_days, 10) AS avg_delivery_days,
       customer_state
FROM rfm_metrics
JOIN customers USING (customer_id)
JOIN review_stats USING (customer_id)
LEFT JOIN delivery_stats USING (customer_id)
