-- Every buyer's scores and segment at each monthly snapshot.
SELECT snapshot_date, customer_id, monetary,
       6 - ntile(5) OVER (PARTITION BY snapshot_date ORDER BY recency_days, customer_id) AS r_score,
       ntile(5) OVER (PARTITION BY snapshot_date ORDER BY frequency, customer_id) AS f_score,
       ntile(5) OVER (PARTITION BY snapshot_date ORDER BY monetary NULLS FIRST, customer_id) AS m_score,
       r_score + f_score + m_score AS rfm_score,
       CASE WHEN rfm_score >= 12 THEN 'Champions'
            WHEN rfm_score >= 9 THEN 'Loyal'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
            WHEN r_score <= 2 THEN 'Lost'
            ELSE 'Potential Loyalists' END AS rfm_segment
FROM rfm_backfill
