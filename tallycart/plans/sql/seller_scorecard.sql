WITH figures AS (
    SELECT seller_id, seller_state, category_focus, count(DISTINCT order_id) AS total_orders,
           sum(price)::DOUBLE AS total_revenue,
           round(avg(price)::DECIMAL(30, 9), 2)::DOUBLE AS avg_item_price,
           round(avg(score)::DECIMAL(30, 9), 2)::DOUBLE AS avg_review_score,
           round((100 * avg(late::INT))::DECIMAL(30, 9), 1)::DOUBLE AS late_delivery_pct
    FROM sold_items
    JOIN sellers USING (seller_id)
    LEFT JOIN reviews USING (order_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY seller_state ORDER BY total_revenue DESC NULLS LAST) AS rank_in_state,
       rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS overall_rank
FROM figures
WHERE total_orders >= 5
ORDER BY overall_rank, seller_id
LIMIT 50
