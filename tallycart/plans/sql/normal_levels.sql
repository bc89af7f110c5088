-- For each level and power in use, the critical value and the mean of z that gives that power, by bisection.
WITH RECURSIVE levels AS (
    SELECT coalesce(alpha, 0.05) AS alpha, coalesce(power, 0.8) AS power FROM api_requests
    UNION
    SELECT unnest([0.01, 0.05, 0.1]), 0.8
), search AS (
    -- Steps 0 to 59 halve their way to the critical value, and steps 60 to 119 to the shift.
    SELECT alpha, power, 0 AS step, 0::DOUBLE AS critical, 0::DOUBLE AS shift FROM levels WHERE alpha > 0 AND alpha < 1
    UNION ALL
    SELECT alpha, power, step + 1,
           critical + if(step < 60 AND rejected > alpha, stride, 0),
           shift + if(step >= 60 AND rejected < power, stride, 0)
    FROM (
        SELECT *, list_sum(list_transform(
            list_transform([c - k, c + k], lambda bound: least(greatest(bound, -9), 9)),
            lambda x: 0.5 - x * exp(-x * x / 2) / sqrt(2 * pi())
                * list_reduce(range(301, 1, -2)::DOUBLE[], lambda series, odd: 1 + series * x * x / odd, 1::DOUBLE)
        )) AS rejected
        FROM (
            SELECT *, 8 / pow(2, step % 60) AS stride, critical + if(step < 60, stride, 0) AS c,
                   shift + if(step < 60, 0, stride) AS k
            FROM search
            WHERE step < 120
        )
    )
)
SELECT alpha, power, critical, shift
FROM search
WHERE step = 120
