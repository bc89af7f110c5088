SELECT strftime(order_date, '%Y-%m') AS month, sum(gross)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders
FROM sold_items
GROUP BY ALL
