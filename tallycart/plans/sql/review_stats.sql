SELECT customer_id, avg(score) AS avg_review_score, count(review_id) AS review_count
FROM shop_orders
LEFT JOIN reviews USING (order_id)
WHERE customer_id IS NOT NULL AND order_date < DATE '2018-07-01'
GROUP BY ALL
