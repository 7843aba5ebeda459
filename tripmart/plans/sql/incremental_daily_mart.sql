SELECT
    loads.source_month,
    pickup_date,
    count(*) AS trip_count,
    avg(trip_distance) AS avg_distance,
    avg(fare_amount) AS avg_fare,
    avg(tip_amount) AS avg_tip,
    avg(total_amount) AS avg_total,
    sum(total_amount) AS total_revenue
FROM (SELECT DISTINCT source_month, pickup_date FROM valid) AS loads
JOIN valid USING (pickup_date)
WHERE valid.source_month <= loads.source_month
GROUP BY ALL
