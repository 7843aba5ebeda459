SELECT
    pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id,
    count(*) AS trip_count,
    avg(trip_distance) AS avg_distance,
    avg(fare_amount) AS avg_fare,
    avg(tip_amount) AS avg_tip,
    avg(total_amount) AS avg_total,
    sum(total_amount) AS total_revenue,
    avg(micros // 60000000) AS avg_duration_minutes
FROM valid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY ALL
