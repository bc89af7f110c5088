SELECT cohort_month, cell.order_month, cell.period,
       round((100 * cell.users / base.users)::DECIMAL(30, 9), 1)::DOUBLE AS retention_pct
FROM cohort_cells cell
JOIN cohort_cells base USING (cohort_month)
WHERE base.calendar_period = 0 AND cohort_month BETWEEN '2017-02' AND '2018-03'
