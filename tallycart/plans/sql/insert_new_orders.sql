SELECT *, NULL::BIGINT AS line_id FROM shop_orders
UNION ALL
SELECT f[1], f[2], f[3]::DATE, f[4]::DATE, f[5]::DATE, f[6], line_id
FROM screened_lines
JOIN stream_store_load USING (target, line_id)
WHERE target = 'shop_orders'
