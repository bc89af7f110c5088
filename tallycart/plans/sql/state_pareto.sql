WITH shares AS (
    SELECT *, revenue::DECIMAL(30, 2) AS amount,
           round((100 * amount / nullif(sum(amount) OVER (), 0))::DECIMAL(30, 9), 1) AS share
    FROM revenue_by_state
)
SELECT state, revenue, orders,
       if(revenue IS NULL, NULL, sum(amount) OVER so_far)::DOUBLE AS running_total,
       share::DOUBLE AS pct_of_total,
       if(revenue IS NULL, NULL, sum(share) OVER so_far)::DOUBLE AS cumulative_pct
FROM shares
WINDOW so_far AS (ORDER BY revenue DESC NULLS LAST, state NULLS FIRST)
