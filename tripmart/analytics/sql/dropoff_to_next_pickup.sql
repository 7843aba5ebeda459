SELECT
    location_id,
    count(*) AS dropoff_count,
    count(*) FILTER (wait <= 3600) AS matched_count,
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM (
    SELECT ending.dolocationid AS location_id,
        date_diff('microsecond', ending.dropoff, starting.pickup) / 1e6 AS wait
    FROM valid AS ending
    ASOF LEFT JOIN valid AS starting
        ON ending.dolocationid = starting.pulocationid AND ending.dropoff < starting.pickup
    WHERE ending.dolocationid IS NOT NULL
)
GROUP BY ALL
