SELECT status, count(*) AS cnt
FROM shop_orders
GROUP BY ALL
