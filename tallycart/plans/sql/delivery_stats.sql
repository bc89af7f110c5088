SELECT customer_id, count(*) FILTER (delivered_date > estimated_delivery) / count(*) AS late_delivery_rate,
       avg(delivered_date - order_date) AS avg_delivery_days
FROM purchases
WHERE order_date < DATE '2018-07-01' AND delivered_date IS NOT NULL
GROUP BY ALL
