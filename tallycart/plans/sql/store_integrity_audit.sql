WITH links(link, parent) AS (
    VALUES ('shop_orders.customer_id', 'customers'), ('ab_events.customer_id', 'customers'),
           ('order_items.order_id', 'shop_orders'), ('reviews.order_id', 'shop_orders'),
           ('order_items.product_id', 'products'), ('order_items.seller_id', 'sellers')
), children AS (
    SELECT 'shop_orders.customer_id' AS link, customer_id AS child FROM shop_orders
    UNION ALL SELECT 'ab_events.customer_id', customer_id FROM ab_events
    UNION ALL SELECT 'order_items.order_id', order_id FROM order_items
    UNION ALL SELECT 'reviews.order_id', order_id FROM reviews
    UNION ALL SELECT 'order_items.product_id', product_id FROM order_items
    UNION ALL SELECT 'order_items.seller_id', seller_id FROM order_items
), matched AS (
    SELECT link, child, row_key, count(row_key) OVER (PARTITION BY link, child) AS siblings
    FROM children
    JOIN links USING (link)
    LEFT JOIN stored_keys ON target = parent AND row_key = child
)
SELECT link, count(siblings) AS child_rows, count(siblings) - count(child) AS null_keys,
       count(child) - count(row_key) AS orphan_rows, count(DISTINCT child) - count(DISTINCT row_key) AS orphan_keys,
       (SELECT count(*) FROM stored_keys WHERE target = parent) - count(DISTINCT row_key) AS childless_parents,
       coalesce(max(siblings), 0) AS max_children
FROM links
LEFT JOIN matched USING (link)
GROUP BY link, parent
