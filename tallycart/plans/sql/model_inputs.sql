-- The 14 model features of each customer, in model order.
SELECT customer_id, frequency, log_monetary, log_recency, avg_order_value, customer_age_days, avg_review_score,
       review_count, late_delivery_rate, avg_delivery_days, rfm_score, r_score, f_score, m_score, state_encoded
FROM customer_features
