SELECT customer_id, DATE '2018-07-01' - max(order_date) AS recency_days, count(DISTINCT order_id) AS frequency,
       sum(gross)::DOUBLE AS monetary, round((monetary / frequency)::DECIMAL(30, 9), 2)::DOUBLE AS avg_order_value,
       DATE '2018-07-01' - min(order_date) AS customer_age_days
FROM sold_items
WHERE customer_id IS NOT NULL AND order_date < DATE '2018-07-01'
GROUP BY customer_id
