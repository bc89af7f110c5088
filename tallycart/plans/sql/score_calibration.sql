SELECT run_id, least(floor(10 * churn_probability)::BIGINT + 1, 10) AS bin, count(*) AS customers,
       avg(churn_probability) AS predicted_rate, avg(actual) AS observed_rate
FROM predictions_csv_export
WHERE actual IN (0, 1)
GROUP BY ALL
