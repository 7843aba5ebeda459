SELECT
    list_max([s FOR s IN [0, 1, 2, 5, 10, 20, 50] IF s <= trip_distance])::BIGINT
        AS band_start_miles,
    count(*) AS trip_count,
    avg(trip_distance) AS avg_distance,
    avg(fare_amount) AS avg_fare,
    avg(tip_amount) AS avg_tip,
    avg(total_amount) AS avg_total,
    sum(total_amount) AS total_revenue,
    sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM valid
GROUP BY 1
