-- The customers of each cohort who order in each month.
SELECT strftime(cohort, '%Y-%m') AS cohort_month, strftime(month, '%Y-%m') AS order_month,
       (month - cohort) // 30 AS period, datediff('month', cohort, month) AS calendar_period,
       count(DISTINCT customer_id) AS users
FROM purchases
GROUP BY ALL
