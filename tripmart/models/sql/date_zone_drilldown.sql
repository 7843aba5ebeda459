SELECT
    pickup_date,
    pulocationid AS pickup_location_id,
    count(*) AS trip_count,
    avg(trip_distance) AS avg_distance,
    avg(fare_amount) AS avg_fare,
    avg(tip_amount) AS avg_tip,
    avg(total_amount) AS avg_total,
    sum(total_amount) AS total_revenue
FROM valid
WHERE pickup_date BETWEEN '2023-02-06' AND '2023-02-12' AND pulocationid BETWEEN 101 AND 150
GROUP BY ALL
