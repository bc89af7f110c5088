SELECT feature, floor(shap_value * 20 + 0.5) / 20 AS shap_bin, count(*) AS customers, min(feature_value) AS min_value,
       avg(feature_value) AS mean_value, max(feature_value) AS max_value
FROM explain_customers
GROUP BY ALL
