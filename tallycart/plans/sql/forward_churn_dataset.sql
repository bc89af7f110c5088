WITH known_reviews AS (
    SELECT customer_id, avg(score) AS score, count(*) AS n
    FROM shop_orders
    JOIN reviews USING (order_id)
    WHERE order_date < DATE '2018-07-01' AND review_date < DATE '2018-07-01'
    GROUP BY ALL
), known_deliveries AS (
    SELECT customer_id, count(*) FILTER (delivered_date > estimated_delivery) / count(*) AS late,
           avg(delivered_date - order_date) AS days
    FROM purchases
    WHERE order_date < DATE '2018-07-01' AND delivered_date < DATE '2018-07-01'
    GROUP BY ALL
), returned AS (
    SELECT customer_id FROM purchases WHERE order_date BETWEEN DATE '2018-07-01' AND DATE '2018-09-28'
)
SELECT f.* REPLACE (
    coalesce(score, 3) AS avg_review_score, coalesce(n, 0) AS review_count, coalesce(late, 0) AS late_delivery_rate,
    coalesce(days, 10) AS avg_delivery_days, (f.customer_id NOT IN (SELECT * FROM returned))::BIGINT AS churned
)
FROM customer_features f
LEFT JOIN known_reviews USING (customer_id)
LEFT JOIN known_deliveries USING (customer_id)
