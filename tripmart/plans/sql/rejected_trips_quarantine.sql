SELECT
    source_month,
    CASE
        WHEN NOT coalesce(fare_amount >= 0, false) THEN 'bad_fare'
        WHEN pickup IS NULL OR dropoff IS NULL THEN 'missing_time'
        WHEN dropoff <= pickup THEN 'time_order'
        WHEN NOT coalesce(trip_distance > 0, false) THEN 'bad_distance'
        WHEN NOT coalesce(total_amount > 0, false) THEN 'bad_total'
    END AS reason,
    vendorid, tpep_pickup_datetime, pulocationid, dolocationid, tpep_dropoff_datetime,
    trip_distance, fare_amount, total_amount
FROM records
WHERE reason IS NOT NULL
