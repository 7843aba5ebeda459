SELECT
    source_month,
    vendorid,
    count(*) AS row_count,
    count(*) FILTER (fare_amount IS NULL OR fare_amount < 0) AS bad_fare,
    count(*) FILTER (micros IS NULL) AS missing_time,
    count(*) FILTER (micros <= 0) AS time_order,
    count(*) FILTER (trip_distance IS NULL OR trip_distance <= 0) AS bad_distance,
    count(*) FILTER (total_amount IS NULL OR total_amount <= 0) AS bad_total,
    count(*) FILTER (is_valid) AS valid_count,
    count(*) FILTER (is_valid AND micros > 6 * 3600e6) AS overlong,
    count(*) FILTER (is_valid AND trip_distance * 3600 > 100 * (micros / 1e6)) AS too_fast
FROM (
    SELECT *, fare_amount >= 0 AND trip_distance > 0 AND total_amount > 0 AND micros > 0 AS is_valid
    FROM records
)
GROUP BY ALL
