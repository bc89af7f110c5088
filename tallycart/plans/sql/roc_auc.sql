-- The Mann-Whitney statistic, from mid-ranks.
WITH ranked AS (
    SELECT run_id, actual,
           rank() OVER (PARTITION BY run_id ORDER BY churn_probability)
               + (count(*) OVER (PARTITION BY run_id, churn_probability) - 1) / 2 AS mid_rank
    FROM predictions_csv_export
    WHERE actual IN (0, 1)
)
SELECT run_id, count(*) FILTER (actual = 1) AS positives, count(*) FILTER (actual = 0) AS negatives,
       (sum(mid_rank * actual) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY run_id
