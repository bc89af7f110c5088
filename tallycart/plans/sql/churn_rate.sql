SELECT if(grouping(customer_state) = 1, 'all', 'state') AS scope, customer_state AS state, count(*) AS n_customers,
       count(*) FILTER (churned = 1) AS n_churned, round(avg(churned)::DECIMAL(30, 12), 4)::DOUBLE AS churn_rate
FROM customer_features
GROUP BY ROLLUP (customer_state)
