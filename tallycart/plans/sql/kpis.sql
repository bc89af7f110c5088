WITH figures AS (
    SELECT (SELECT sum(price + freight_value) FROM order_items) AS revenue,
           count(*) AS total_orders,
           (SELECT count(*) FROM customers) AS total_customers,
           (SELECT avg(score) FROM reviews) AS score,
           100 * count(*) FILTER (delivered_date > estimated_delivery) / nullif(count(delivered_date), 0) AS late
    FROM shop_orders
    WHERE status = 'delivered'
)
SELECT revenue::DOUBLE AS total_revenue, total_orders, total_customers,
       if(total_orders = 0, 0, round((revenue / total_orders)::DECIMAL(30, 9), 2))::DOUBLE AS avg_order_value,
       round(score::DECIMAL(30, 9), 2)::DOUBLE AS avg_review_score,
       round(late::DECIMAL(30, 9), 1)::DOUBLE AS late_delivery_pct
FROM figures
