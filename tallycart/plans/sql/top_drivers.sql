SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY abs(e.shap_value) DESC, feature) AS position,
       feature, round(e.shap_value, 4) + 0 AS shap_value, if(e.shap_value > 0, 'increases', 'decreases') AS direction
FROM explain_customers e
QUALIFY position <= 3
