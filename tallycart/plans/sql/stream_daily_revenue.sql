SELECT order_date, sum(gross)::DOUBLE AS revenue, count(*) AS items_sold, count(DISTINCT order_id) AS orders
FROM sold_items
WHERE order_date IS NOT NULL
GROUP BY ALL
