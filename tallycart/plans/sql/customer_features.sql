WITH modelled AS (
    SELECT * FROM customer_profile WHERE monetary >= 0
), measured AS (
    SELECT customer_id, unnest(['r', 'f', 'm']) AS measure, unnest([recency_days, frequency, monetary]) AS raw
    FROM modelled
), capped AS (
    SELECT *,
           if(measure = 'r', raw, least(raw, round(quantile_cont(raw, 0.99) OVER (PARTITION BY measure), 8))) AS value
    FROM measured
), quintiles AS (
    SELECT measure, list_transform(quantile_cont(value, [0, 0.2, 0.4, 0.6, 0.8, 1]), lambda q: round(q, 8)) AS q
    FROM capped
    GROUP BY measure
), edges AS (
    SELECT measure, if(list_unique(q) = 6, q[step + 1], round(q[1] + (q[6] - q[1]) * step / 5, 8)) AS edge,
           q[1] = q[6] AS constant
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM quintiles)
), bins AS (
    SELECT customer_id, measure, if(constant, 3, 1 + count(*) FILTER (edge < value)) AS bin
    FROM capped
    JOIN edges USING (measure)
    GROUP BY customer_id, measure, constant
), scores AS (
    SELECT customer_id, 6 - max(bin) FILTER (measure = 'r') AS r_score, max(bin) FILTER (measure = 'f') AS f_score,
           max(bin) FILTER (measure = 'm') AS m_score
    FROM bins
    GROUP BY ALL
)
SELECT modelled.*, (recency_days > 90)::BIGINT AS churned, r_score, f_score, m_score,
       r_score + f_score + m_score AS rfm_score,
       coalesce(list_position(['SP', 'RJ', 'MG', 'RS', 'PR'], customer_state), 0)::BIGINT AS state_encoded,
       ln(1 + monetary) AS log_monetary, ln(1 + recency_days) AS log_recency
FROM modelled
JOIN scores USING (customer_id)
