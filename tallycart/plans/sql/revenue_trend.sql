WITH months AS (
    SELECT strftime(order_date, '%Y-%m') AS month, sum(gross) AS revenue, count(DISTINCT order_id) AS order_count,
           avg(gross) AS per_item
    FROM sold_items
    GROUP BY ALL
)
SELECT month, revenue::DOUBLE AS monthly_revenue, order_count,
       round(per_item::DECIMAL(30, 9), 2)::DOUBLE AS avg_order_value,
       (sum(revenue) OVER (ORDER BY month NULLS FIRST))::DOUBLE AS running_total_revenue
FROM months
