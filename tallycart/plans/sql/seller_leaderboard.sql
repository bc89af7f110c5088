SELECT seller_id, seller_state, total_orders AS orders, total_revenue AS revenue, avg_review_score AS avg_score,
       late_delivery_pct AS late_pct, row_number() OVER (ORDER BY overall_rank, seller_id) AS position
FROM seller_scorecard
