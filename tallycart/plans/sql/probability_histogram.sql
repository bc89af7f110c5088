SELECT run_id, least(floor(40 * churn_probability)::BIGINT + 1, 40) AS bin, risk_tier, count(*) AS count
FROM predictions_csv_export
GROUP BY ALL
