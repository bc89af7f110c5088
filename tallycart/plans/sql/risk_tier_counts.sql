SELECT run_id, risk_tier AS tier, count(*) AS count,
       list_position(['LOW', 'MEDIUM', 'HIGH'], risk_tier)::BIGINT - 1 AS tier_order
FROM predictions_csv_export
GROUP BY ALL
