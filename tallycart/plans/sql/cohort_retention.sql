SELECT cohort_month, cell.period, cell.users AS retained_users, base.users AS cohort_size,
       round((100 * cell.users / base.users)::DECIMAL(30, 9), 1)::DOUBLE AS retention_pct
FROM cohort_cells cell
JOIN cohort_cells base USING (cohort_month)
WHERE base.period = 0 AND cell.period <= 6 AND cohort_month >= '2017-03'
