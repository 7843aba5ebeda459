SELECT
    tpep_pickup_datetime::DATE AS pickup_date,
    count(*) AS trip_count,
    avg(trip_distance) AS avg_distance,
    avg(fare_amount) AS avg_fare,
    avg(if(tip_amount::TEXT LIKE '%nan', NULL, tip_amount)) AS avg_tip,
    avg(total_amount) AS avg_total,
    sum(total_amount) AS total_revenue
FROM (
    SELECT * FROM raw_trips WHERE source_month NOT IN (SELECT source_month FROM reissued_trips)
    UNION ALL BY NAME
    SELECT * FROM reissued_trips
)
WHERE if(fare_amount::TEXT LIKE '%nan', NULL, fare_amount) >= 0
    AND if(trip_distance::TEXT LIKE '%nan', NULL, trip_distance) > 0
    AND if(total_amount::TEXT LIKE '%nan', NULL, total_amount) > 0
    AND tpep_dropoff_datetime > tpep_pickup_datetime
GROUP BY ALL
