SELECT
    pulocationid AS pickup_location_id,
    CASE
        WHEN pulocationid BETWEEN 1 AND 50 THEN 'Manhattan'
        WHEN pulocationid BETWEEN 51 AND 100 THEN 'Brooklyn'
        WHEN pulocationid BETWEEN 101 AND 150 THEN 'Queens'
        WHEN pulocationid BETWEEN 151 AND 200 THEN 'Bronx'
        ELSE 'Staten Island'
    END AS borough,
    'Zone ' || pulocationid AS zone,
    count(*) AS trip_count,
    avg(trip_distance) AS avg_distance,
    avg(fare_amount) AS avg_fare,
    avg(tip_amount) AS avg_tip,
    avg(total_amount) AS avg_total,
    sum(total_amount) AS total_revenue
FROM valid
WHERE pulocationid IS NOT NULL
GROUP BY ALL
