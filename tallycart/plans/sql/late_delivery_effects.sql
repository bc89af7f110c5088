WITH compared AS (
    SELECT order_id, customer_state AS state, coalesce(delivered_date > estimated_delivery, false) AS late,
           delivered_date - order_date AS days,
           EXISTS (
               SELECT 1 FROM purchases later
               WHERE later.customer_id = o.customer_id AND later.order_date - o.order_date BETWEEN 1 AND 90
           ) AS reordered
    FROM purchases o
    JOIN customers USING (customer_id)
    WHERE order_date < DATE '2018-07-01' AND delivered_date IS NOT NULL
), scores AS (
    SELECT order_id, count(score) AS n, sum(score) AS total FROM reviews GROUP BY ALL
)
SELECT state, late, count(*) AS orders, round(avg(days)::DECIMAL(30, 9), 2)::DOUBLE AS avg_delivery_days,
       coalesce(sum(n), 0)::BIGINT AS review_count,
       round((sum(total) / sum(n))::DECIMAL(30, 9), 2)::DOUBLE AS avg_review_score,
       round((100 * avg(reordered::INT))::DECIMAL(30, 9), 1)::DOUBLE AS reorder_pct
FROM compared
LEFT JOIN scores USING (order_id)
GROUP BY ALL
