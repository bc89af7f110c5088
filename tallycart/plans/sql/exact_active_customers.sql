-- The true counts that approx_active_customers estimates.
SELECT strftime(m.month, '%Y-%m') AS month, count(*) FILTER (p.month = m.month) AS orders,
       count(DISTINCT customer_id) FILTER (p.month = m.month) AS monthly_buyers,
       count(DISTINCT customer_id) FILTER (datediff('month', p.month, m.month) <= 2) AS quarter_buyers,
       count(DISTINCT customer_id) AS buyers_to_date
FROM (SELECT DISTINCT month FROM purchases) m
JOIN purchases p ON p.month <= m.month
GROUP BY m.month
