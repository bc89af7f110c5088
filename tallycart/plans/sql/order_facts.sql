SELECT order_id, customer_id, order_date, status, strftime(order_date, '%Y-%m') AS month, customer_state,
       (SELECT count(*) FROM order_items i WHERE i.order_id = o.order_id) AS item_count,
       (SELECT sum(price + freight_value)::DOUBLE FROM order_items i WHERE i.order_id = o.order_id) AS gross,
       (SELECT count(*) FROM reviews r WHERE r.order_id = o.order_id) AS review_count,
       (SELECT avg(score) FROM reviews r WHERE r.order_id = o.order_id) AS avg_review_score,
       delivered_date - order_date AS delivery_days,
       delivered_date > coalesce(estimated_delivery, delivered_date) AS late
FROM shop_orders o
LEFT JOIN customers USING (customer_id)
