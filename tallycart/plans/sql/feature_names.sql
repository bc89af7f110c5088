-- The model features and the names under which reports show them.
SELECT *
FROM (
    VALUES ('frequency', 'Order Frequency'), ('log_monetary', 'Total Spend (log)'),
           ('log_recency', 'Days Since Last Order (log)'), ('avg_order_value', 'Avg Order Value'),
           ('customer_age_days', 'Customer Age (days)'), ('avg_review_score', 'Avg Review Score'),
           ('review_count', 'Review Count'), ('late_delivery_rate', 'Late Delivery Rate'),
           ('avg_delivery_days', 'Avg Delivery Days'), ('rfm_score', 'RFM Score'), ('r_score', 'Recency Score'),
           ('f_score', 'Frequency Score'), ('m_score', 'Monetary Score'), ('state_encoded', 'Customer State')
) names(feature, display_name)
