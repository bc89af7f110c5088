SELECT customer_state AS state, sum(gross)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders
FROM sold_items
JOIN customers USING (customer_id)
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, state NULLS FIRST
LIMIT 15
