SELECT
    pulocationid AS pickup_location_id,
    hour(pickup) AS hour_of_day,
    count(*) AS trip_count,
    median(mph) AS median_mph,
    median(mph) / any_value(all_day) AS relative_speed
FROM (
    SELECT *, trip_distance / (micros / 3600e6) AS mph,
        median(mph) OVER (PARTITION BY pulocationid) AS all_day
    FROM valid
    WHERE pulocationid IS NOT NULL
)
GROUP BY ALL
