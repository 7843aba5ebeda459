WITH observations AS (
    SELECT
        source_month,
        unnest(['fare', 'distance', 'minutes']) AS measure,
        unnest([fare_amount, trip_distance, micros / 60000000]) AS value
    FROM valid
),
shares AS (
    SELECT
        measure,
        source_month,
        low,
        (count(*) FILTER (value >= low AND value < high) + 0.5) / (count(*) + 4) AS share
    FROM (
        SELECT
            *,
            unnest([0, 1, 2, 4, 8, 16, 32, 64]) AS low,
            unnest([1, 2, 4, 8, 16, 32, 64, 'Infinity'::DOUBLE]) AS high
        FROM observations
    )
    GROUP BY ALL
)
SELECT measure, source_month, previous_month, sum((share - earlier) * ln(share / earlier)) AS psi
FROM (
    SELECT *, lag(source_month) OVER w AS previous_month, lag(share) OVER w AS earlier
    FROM shares
    WINDOW w AS (PARTITION BY measure, low ORDER BY source_month)
)
WHERE previous_month IS NOT NULL
GROUP BY ALL
