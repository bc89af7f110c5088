SELECT m.*, r_score, f_score, m_score, rfm_score, rfm_segment
FROM rfm_metrics m
JOIN monthly_segments USING (customer_id)
WHERE snapshot_date = DATE '2018-07-01'
