SELECT
    *,
    dropoffs - pickups AS net_inflow,
    (sum(dropoffs - pickups) OVER (PARTITION BY location_id ORDER BY hour_of_day))::BIGINT
        AS running_inflow
FROM (
    SELECT location_id, hour_of_day, count(*) FILTER (starts) AS pickups,
        count(*) FILTER (NOT starts) AS dropoffs
    FROM (
        SELECT pulocationid AS location_id, hour(pickup) AS hour_of_day, true AS starts FROM valid
        UNION ALL
        SELECT dolocationid, hour(dropoff), false FROM valid
    )
    WHERE location_id IS NOT NULL
    GROUP BY ALL
)
