SELECT (SELECT coalesce(max(id), 0) FROM order_items) + row_number() OVER (ORDER BY line_id) AS id, line_id,
       f[1] AS order_id, f[2] AS product_id, f[3] AS seller_id,
       f[4]::DECIMAL(18, 2) AS price, f[5]::DECIMAL(18, 2) AS freight_value
FROM screened_lines
WHERE target = 'order_items' AND reason IS NULL
