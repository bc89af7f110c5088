SELECT customer_id, count(*) AS frequency, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       strftime(cohort, '%Y-%m') AS cohort_month, count(DISTINCT month) AS active_months,
       max(max(order_date)) OVER () - max(order_date) AS recency_days, (recency_days > 90)::BIGINT AS churned
FROM purchases
GROUP BY customer_id, cohort
