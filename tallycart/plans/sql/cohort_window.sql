SELECT cohort_month AS cohort, period, retention_pct AS retention
FROM cohort_retention
WHERE cohort_month <= '2018-04'
