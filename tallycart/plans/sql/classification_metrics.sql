SELECT run_id,
       count(*) FILTER (predicted = 1 AND actual = 1) AS tp, count(*) FILTER (predicted = 1 AND actual = 0) AS fp,
       count(*) FILTER (predicted = 0 AND actual = 1) AS fn, count(*) FILTER (predicted = 0 AND actual = 0) AS tn,
       round(((tp + tn) / count(*))::DECIMAL(30, 12), 4)::DOUBLE AS accuracy,
       round((2 * tp / greatest(2 * tp + fp + fn, 1))::DECIMAL(30, 12), 4)::DOUBLE AS f1
FROM predictions_csv_export
WHERE actual IN (0, 1)
GROUP BY run_id
