SELECT
    source_month,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value::TEXT LIKE '%nan') AS nan_count,
    count(DISTINCT value) FILTER (value::TEXT NOT LIKE '%nan') AS distinct_count,
    min(value) FILTER (value::TEXT NOT LIKE '%nan') AS min_value,
    max(value) FILTER (value::TEXT NOT LIKE '%nan') AS max_value
FROM raw_trips
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (
        vendorid, passenger_count, trip_distance, ratecodeid, pulocationid, dolocationid,
        payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge
    )
)
GROUP BY ALL
