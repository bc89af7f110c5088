-- The key of every row of the five keyed tables.
SELECT 'customers' AS target, customer_id AS row_key FROM customers
UNION ALL SELECT 'sellers', seller_id FROM sellers
UNION ALL SELECT 'products', product_id FROM products
UNION ALL SELECT 'shop_orders', order_id FROM shop_orders
UNION ALL SELECT 'reviews', review_id FROM reviews
