SELECT category, sum(s.price)::DOUBLE AS revenue, count(*) AS items_sold,
       row_number() OVER (ORDER BY sum(s.price) DESC NULLS LAST, category NULLS FIRST) AS position
FROM sold_items s
JOIN products USING (product_id)
GROUP BY category
