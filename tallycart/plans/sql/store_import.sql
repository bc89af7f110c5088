SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'ab_events', count(*) FROM ab_events
