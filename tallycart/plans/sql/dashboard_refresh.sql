SELECT 'kpis' AS dataset, count(*) AS row_count, sum(total_revenue) AS control_total FROM kpis
UNION ALL SELECT 'monthly_revenue', count(*), sum(revenue) FROM monthly_revenue
UNION ALL SELECT 'category_revenue', count(*), sum(revenue) FROM category_revenue
UNION ALL SELECT 'state_pareto', count(*), sum(revenue) FROM state_pareto
UNION ALL SELECT 'order_status_counts', count(*), sum(cnt) FROM order_status_counts
UNION ALL SELECT 'cohort_matrix', count(*), sum(period_1) FROM cohort_matrix
UNION ALL SELECT 'seller_leaderboard', count(*), sum(revenue) FROM seller_leaderboard
UNION ALL SELECT 'ab_tests', count(*), sum(n_control) FROM ab_tests
UNION ALL SELECT 'risk_tier_counts', count(*), sum(count) FROM risk_tier_counts
UNION ALL SELECT 'probability_histogram', count(*), sum(count) FROM probability_histogram
UNION ALL SELECT 'high_risk_customers', count(*), sum(churn_probability) FROM high_risk_customers
UNION ALL SELECT 'label_correlations', count(*), sum(correlation) FROM label_correlations
