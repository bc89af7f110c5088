"""The churn model: training sets, boosting, tuning, model registry, scoring and explanations."""
