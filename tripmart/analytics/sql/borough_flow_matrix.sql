SELECT
    coalesce(origin.borough, 'Unknown') AS pickup_borough,
    coalesce(destination.borough, 'Unknown') AS dropoff_borough,
    count(*) AS trip_count,
    sum(total_amount) AS total_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share_of_pickups
FROM valid
LEFT JOIN zone_lookup AS origin ON pulocationid = origin.locationid
LEFT JOIN zone_lookup AS destination ON dolocationid = destination.locationid
GROUP BY 1, 2
