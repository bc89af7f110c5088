-- Each item of a delivered order, with that order.
SELECT i.order_id, i.product_id, i.seller_id, i.price, i.price + i.freight_value AS gross,
       o.customer_id, o.order_date, coalesce(o.delivered_date > o.estimated_delivery, false) AS late
FROM order_items i
JOIN shop_orders o USING (order_id)
WHERE o.status = 'delivered'
