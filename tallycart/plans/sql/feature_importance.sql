SELECT feature, avg(abs(shap_value)) AS mean_abs_shap,
       row_number() OVER (ORDER BY mean_abs_shap DESC, feature) AS position
FROM explain_customers
GROUP BY feature
