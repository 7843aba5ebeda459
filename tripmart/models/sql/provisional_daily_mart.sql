WITH sent AS (
    SELECT *
    FROM messages
    WHERE fare_amount >= 0 AND trip_distance > 0 AND total_amount > 0
        AND tpep_dropoff_datetime > tpep_pickup_datetime
        AND vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, pulocationid, dolocationid
        ORDER BY published_at DESC, message_id DESC
    )
)
SELECT
    tpep_pickup_datetime::DATE AS pickup_date,
    count(*) AS trip_count,
    avg(trip_distance) AS avg_distance,
    avg(fare_amount) AS avg_fare,
    avg(tip_amount) AS avg_tip,
    avg(total_amount) AS avg_total,
    sum(total_amount) AS total_revenue,
    count(message_id) AS unfiled_count
FROM (
    SELECT * FROM valid
    UNION ALL BY NAME
    SELECT *
    FROM sent ANTI JOIN records USING (vendorid, tpep_pickup_datetime, pulocationid, dolocationid)
)
GROUP BY ALL
