SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY churn_probability DESC, customer_id) AS position,
       customer_id, churn_probability,
       round(churn_probability::VARCHAR::DECIMAL(24, 20) * 100, 2) || '%' AS probability_text, risk_tier
FROM predictions_csv_export
WHERE risk_tier = 'HIGH'
QUALIFY position <= 20
