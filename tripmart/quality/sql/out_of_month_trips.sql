SELECT
    source_month,
    strftime(pickup, '%Y-%m') AS pickup_month,
    count(*) AS trip_count,
    min(pickup) AS first_pickup,
    max(pickup) AS last_pickup,
    count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS share_of_file
FROM staged
GROUP BY 1, 2
QUALIFY pickup_month IS DISTINCT FROM source_month
