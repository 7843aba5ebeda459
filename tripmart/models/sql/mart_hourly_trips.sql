SELECT
    year(pickup) AS year,
    month(pickup) AS month,
    day(pickup) AS day,
    hour(pickup) AS hour_of_day,
    pickup_date,
    count(*) AS trip_count,
    avg(trip_distance) AS avg_distance,
    avg(fare_amount) AS avg_fare,
    avg(tip_amount) AS avg_tip,
    avg(total_amount) AS avg_total,
    sum(total_amount) AS total_revenue,
    isodow(pickup) > 5 AS is_weekend
FROM valid
GROUP BY ALL
