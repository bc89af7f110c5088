WITH buyers AS (
    SELECT customer_id, monetary, monetary::DECIMAL(30, 2) AS amount FROM rfm_metrics WHERE monetary IS NOT NULL
)
SELECT customer_id, monetary, row_number() OVER so_far AS position, (sum(amount) OVER so_far)::DOUBLE AS running_total,
       round((100 * running_total / nullif(sum(amount) OVER (), 0))::DECIMAL(30, 12), 4)::DOUBLE AS cumulative_pct
FROM buyers
WINDOW so_far AS (ORDER BY monetary DESC, customer_id)
