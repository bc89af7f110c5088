-- Units and conversions per arm, in each of the ways that an experiment is broken down.
WITH exposures AS (
    SELECT * FROM ab_events WHERE experiment_id IS NOT NULL AND variant IN ('control', 'treatment')
), units AS (
    SELECT 'experiment' AS breakdown, experiment_id, variant, converted FROM ab_events WHERE experiment_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'state' AS breakdown, experiment_id, customer_state AS state, variant, converted
    FROM exposures JOIN customers USING (customer_id)
    UNION ALL BY NAME
    SELECT 'customer' AS breakdown, experiment_id, if(count(DISTINCT variant) = 1, min(variant), 'mixed') AS variant,
           max((converted = 1)::INT) AS converted
    FROM exposures WHERE customer_id IS NOT NULL GROUP BY experiment_id, customer_id
    UNION ALL BY NAME
    SELECT 'day' AS breakdown, experiment_id, day, variant, converted
    FROM (SELECT DISTINCT experiment_id, event_date AS day FROM exposures) JOIN exposures USING (experiment_id)
    WHERE event_date <= day
)
SELECT breakdown, experiment_id, state, day, count(*) FILTER (variant = 'mixed') AS n_mixed,
       count(*) FILTER (variant = 'control') AS n_control, count(*) FILTER (variant = 'treatment') AS n_treatment,
       count(*) FILTER (variant = 'control' AND converted = 1) AS converted_control,
       count(*) FILTER (variant = 'treatment' AND converted = 1) AS converted_treatment
FROM units
GROUP BY ALL
