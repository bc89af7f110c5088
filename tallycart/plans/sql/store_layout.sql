WITH months AS (
    SELECT order_id, strftime(order_date, '%Y-%m') AS slice, order_date FROM shop_orders
), sliced(table_name, slice, day) AS (
    SELECT 'shop_orders', slice, order_date FROM months
    UNION ALL SELECT 'order_items', slice, NULL FROM order_items LEFT JOIN months USING (order_id)
    UNION ALL SELECT 'reviews', slice, review_date FROM reviews LEFT JOIN months USING (order_id)
    UNION ALL SELECT 'ab_events', experiment_id, event_date FROM ab_events
    UNION ALL SELECT 'customers', NULL, signup_date FROM customers
    UNION ALL SELECT 'sellers', NULL, NULL FROM sellers
    UNION ALL SELECT 'products', NULL, NULL FROM products
)
SELECT table_name, slice, count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM sliced
GROUP BY ALL
