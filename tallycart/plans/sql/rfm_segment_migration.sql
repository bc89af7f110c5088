SELECT coalesce(april.rfm_segment, 'No Orders') AS from_segment, july.rfm_segment AS to_segment,
       count(*) AS customers, sum(july.monetary::DECIMAL(30, 2))::DOUBLE AS monetary
FROM rfm_segments july
LEFT JOIN monthly_segments april ON april.customer_id = july.customer_id AND snapshot_date = DATE '2018-04-01'
GROUP BY ALL
