-- Each delivered order that names a customer and a date, with the month of that customer's first one.
SELECT *, date_trunc('month', order_date)::DATE AS month,
       date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort
FROM shop_orders
WHERE status = 'delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
