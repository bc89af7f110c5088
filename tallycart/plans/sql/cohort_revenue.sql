WITH sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
), cells AS (
    SELECT cohort, datediff('month', cohort, month) AS period, count(DISTINCT order_id) AS orders,
           coalesce(sum(price + freight_value), 0) AS gross
    FROM purchases
    LEFT JOIN order_items USING (order_id)
    GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, period, cohort_size, orders, gross::DOUBLE AS revenue,
       (sum(gross) OVER (PARTITION BY cohort ORDER BY period))::DOUBLE AS cumulative_revenue,
       round((cumulative_revenue / cohort_size)::DECIMAL(30, 9), 2)::DOUBLE AS value_per_customer
FROM cells
JOIN sizes USING (cohort)
