SELECT
    pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id,
    isodow(pickup) > 5 AS is_weekend,
    count(*) AS trip_count,
    list_sort(list(micros // 1000000))[(count(*) + 1) // 2] AS p50_seconds,
    list_sort(list(micros // 1000000))[(count(*) * 9 + 9) // 10] AS p90_seconds
FROM valid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2, 3
