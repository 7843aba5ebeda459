WITH medians AS (
    SELECT
        pulocationid,
        dolocationid,
        list_sort(list(trip_distance))[(count(*) + 1) // 2] AS median_distance,
        list_sort(list(micros))[(count(*) + 1) // 2] AS median_micros
    FROM valid
    GROUP BY pulocationid, dolocationid
),
paid AS (
    SELECT
        *,
        (trip_distance > 0) IS NOT TRUE AS distance_estimated,
        (dropoff > pickup) IS NOT TRUE AS dropoff_estimated
    FROM staged
    WHERE pickup IS NOT NULL AND total_amount > 0
)
SELECT
    vendorid,
    tpep_pickup_datetime,
    if(dropoff_estimated, pickup + to_microseconds(median_micros), dropoff) AS tpep_dropoff_datetime,
    pulocationid,
    dolocationid,
    if(distance_estimated, median_distance, trip_distance) AS trip_distance,
    fare_amount,
    total_amount,
    distance_estimated,
    dropoff_estimated
FROM paid LEFT JOIN medians USING (pulocationid, dolocationid)
WHERE median_distance IS NOT NULL OR NOT (distance_estimated OR dropoff_estimated)
