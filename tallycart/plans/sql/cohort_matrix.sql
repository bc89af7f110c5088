SELECT cohort,
       avg(retention) FILTER (period = 0) AS period_0,
       avg(retention) FILTER (period = 1) AS period_1,
       avg(retention) FILTER (period = 2) AS period_2,
       avg(retention) FILTER (period = 3) AS period_3,
       avg(retention) FILTER (period = 4) AS period_4,
       avg(retention) FILTER (period = 5) AS period_5,
       avg(retention) FILTER (period = 6) AS period_6
FROM cohort_window
GROUP BY ALL
