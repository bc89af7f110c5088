SELECT *
FROM experiment_results
WHERE alpha = 0.05
