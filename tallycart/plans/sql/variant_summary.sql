SELECT experiment_id, variant, count(*) AS total_exposed, sum(converted)::BIGINT AS total_converted,
       round((100 * avg(converted))::DECIMAL(30, 10), 3)::DOUBLE AS conversion_rate_pct,
       min(event_date) AS experiment_start, max(event_date) AS experiment_end
FROM ab_events
GROUP BY ALL
