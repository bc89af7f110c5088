SELECT snapshot_date, customer_id, count(DISTINCT order_id) AS frequency, sum(gross)::DOUBLE AS monetary,
       snapshot_date - max(order_date) AS recency_days, snapshot_date - min(order_date) AS customer_age_days,
       (recency_days > 90)::BIGINT AS churned
FROM (SELECT (DATE '2017-08-01' + to_months(step::INT))::DATE AS snapshot_date FROM range(12) steps(step))
JOIN sold_items ON order_date < snapshot_date
WHERE customer_id IS NOT NULL
GROUP BY snapshot_date, customer_id
