SELECT
    pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id,
    count(*) AS trip_estimate,
    (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM valid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2
QUALIFY trip_estimate * 1000 >= total_trips
