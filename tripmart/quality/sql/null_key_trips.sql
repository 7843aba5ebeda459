SELECT
    strftime(pickup, '%Y%m%d%H') AS pickup_datetime_id,
    strftime(dropoff, '%Y%m%d%H') AS dropoff_datetime_id,
    pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id,
    passenger_count, trip_distance, fare_amount, tip_amount, total_amount, pickup_date,
    micros // 60000000 AS trip_duration_minutes
FROM valid
WHERE vendorid + pulocationid + dolocationid IS NULL
