WITH seller_orders AS (
    SELECT seller_id, order_id, late, sum(price) AS revenue FROM sold_items GROUP BY ALL
), scores AS (
    SELECT seller_id, avg(score) AS score FROM seller_orders JOIN reviews USING (order_id) GROUP BY ALL
), figures AS (
    SELECT seller_id, count(*) AS total_orders, sum(revenue) AS revenue, 100 * avg(late::INT) AS late
    FROM seller_orders
    GROUP BY ALL
)
SELECT seller_id, seller_state, total_orders, revenue::DOUBLE AS total_revenue,
       round(score::DECIMAL(30, 9), 2)::DOUBLE AS avg_review_score,
       round(late::DECIMAL(30, 9), 1)::DOUBLE AS late_delivery_pct,
       rank() OVER (PARTITION BY seller_state ORDER BY revenue DESC NULLS LAST) AS rank_in_state,
       rank() OVER (ORDER BY revenue DESC NULLS LAST) AS overall_rank
FROM figures
JOIN sellers USING (seller_id)
LEFT JOIN scores USING (seller_id)
WHERE total_orders >= 5
