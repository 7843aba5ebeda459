SELECT
    count(*) AS trip_count,
    sum(total_amount) AS total_revenue,
    avg(trip_distance) AS avg_distance,
    avg(fare_amount) AS avg_fare,
    avg(total_amount) AS avg_total
FROM valid
