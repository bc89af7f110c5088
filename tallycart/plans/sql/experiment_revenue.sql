WITH participants AS (
    SELECT * FROM ab_events
    WHERE experiment_id IS NOT NULL AND customer_id IS NOT NULL AND event_date IS NOT NULL
      AND variant IN ('control', 'treatment')
    QUALIFY row_number() OVER (PARTITION BY experiment_id, customer_id ORDER BY event_date, id) = 1
)
SELECT experiment_id, variant, count(DISTINCT e.customer_id) AS customers, count(DISTINCT o.customer_id) AS buyers,
       count(DISTINCT o.order_id) AS orders, coalesce(sum(price + freight_value), 0)::DOUBLE AS revenue,
       round((revenue / count(DISTINCT e.customer_id))::DECIMAL(30, 9), 2)::DOUBLE AS revenue_per_customer
FROM participants e
LEFT JOIN purchases o ON o.customer_id = e.customer_id AND o.order_date BETWEEN e.event_date AND e.event_date + 29
LEFT JOIN order_items i ON i.order_id = o.order_id
GROUP BY experiment_id, variant
