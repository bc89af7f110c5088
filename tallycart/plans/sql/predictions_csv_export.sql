SELECT DISTINCT run_id, customer_id, churn_probability, (churn_probability > 0.5)::INT AS predicted, actual,
       CASE WHEN churn_probability >= 0.65 THEN 'HIGH' WHEN churn_probability >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END
           AS risk_tier
FROM past_predictions
WHERE churn_probability BETWEEN 0 AND 1 AND NOT isnan(churn_probability)
