SELECT
    vendorid, tpep_pickup_datetime, pulocationid, dolocationid, source_month,
    tpep_dropoff_datetime, trip_distance, fare_amount, total_amount,
    count(*) OVER (PARTITION BY vendorid, pickup, pulocationid, dolocationid) AS record_count
FROM valid
WHERE vendorid + pulocationid + dolocationid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY vendorid, pickup, pulocationid, dolocationid
    ORDER BY source_month DESC, dropoff DESC, total_amount DESC, fare_amount DESC,
        trip_distance DESC
)
