-- Each landing line once, with its fields (empty ones as null) and the reason to reject it, if any.
WITH layouts(target, kinds, keyed) AS (
    -- A letter per field: text, date, int or money.
    VALUES ('customers', 'ttd', true), ('sellers', 'ttt', true), ('products', 'ttmi', true),
           ('shop_orders', 'ttdddt', true), ('reviews', 'ttid', true), ('order_items', 'tttmm', false),
           ('ab_events', 'ttttdi', false)
), lines AS (
    SELECT DISTINCT line_id, target, list_transform(string_split(line, ','), lambda field: nullif(field, '')) AS f
    FROM landing_lines
)
SELECT line_id, target, keyed, f,
       CASE WHEN kinds IS NULL THEN 'unknown_target'
            WHEN len(f) IS DISTINCT FROM len(kinds) THEN 'field_count'
            WHEN keyed AND f[1] IS NULL THEN 'missing_key'
            WHEN list_contains(list_transform(f, lambda field, i: CASE kinds[i]
                WHEN 'd' THEN regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND (field IS NULL OR coalesce(year(try_cast(field AS DATE)) > 0, false))
                WHEN 'i' THEN regexp_full_match(field, '-?[0-9]{1,9}')
                WHEN 'm' THEN regexp_full_match(field, '-?[0-9]{1,16}([.][0-9]{1,2})?') END), false) THEN 'bad_value'
       END AS reason
FROM lines
LEFT JOIN layouts USING (target)
