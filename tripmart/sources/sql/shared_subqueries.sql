-- NaN is recognised by its text, here and in every statement. DuckDB can fold isnan() to false on
-- the strength of Parquet's minimum and maximum, which leave NaN out.
WITH records AS (
    SELECT * REPLACE (
        if(trip_distance::TEXT LIKE '%nan', NULL, trip_distance) AS trip_distance,
        if(fare_amount::TEXT LIKE '%nan', NULL, fare_amount) AS fare_amount,
        if(extra::TEXT LIKE '%nan', NULL, extra) AS extra,
        if(mta_tax::TEXT LIKE '%nan', NULL, mta_tax) AS mta_tax,
        if(tip_amount::TEXT LIKE '%nan', NULL, tip_amount) AS tip_amount,
        if(tolls_amount::TEXT LIKE '%nan', NULL, tolls_amount) AS tolls_amount,
        if(improvement_surcharge::TEXT LIKE '%nan', NULL, improvement_surcharge)
            AS improvement_surcharge,
        if(total_amount::TEXT LIKE '%nan', NULL, total_amount) AS total_amount,
        if(congestion_surcharge::TEXT LIKE '%nan', NULL, congestion_surcharge)
            AS congestion_surcharge,
        if(airport_fee::TEXT LIKE '%nan', NULL, airport_fee) AS airport_fee
    ),
        tpep_pickup_datetime AS pickup,
        tpep_dropoff_datetime AS dropoff,
        tpep_pickup_datetime::DATE AS pickup_date,
        date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS micros
    FROM raw_trips
),
staged AS (
    SELECT * FROM records WHERE fare_amount >= 0
),
valid AS (
    SELECT * FROM staged WHERE trip_distance > 0 AND total_amount > 0 AND dropoff > pickup
),
messages AS (
    SELECT
        message_id,
        published_at,
        sender_id,
        delivery_count,
        doc IS NULL AS is_malformed,
        if(json_type(doc, 'vendorid') IN ('BIGINT', 'UBIGINT'),
            try_cast(doc ->> 'vendorid' AS BIGINT), NULL) AS vendorid,
        if(regexp_full_match(doc ->> 'tpep_pickup_datetime', time_pattern),
            try_cast(doc ->> 'tpep_pickup_datetime' AS TIMESTAMP), NULL) AS tpep_pickup_datetime,
        if(regexp_full_match(doc ->> 'tpep_dropoff_datetime', time_pattern),
            try_cast(doc ->> 'tpep_dropoff_datetime' AS TIMESTAMP), NULL) AS tpep_dropoff_datetime,
        if(json_type(doc, 'passenger_count') IN ('BIGINT', 'UBIGINT'),
            try_cast(doc ->> 'passenger_count' AS BIGINT), NULL) AS passenger_count,
        if(json_type(doc, 'trip_distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(doc ->> 'trip_distance' AS DOUBLE), NULL) AS trip_distance,
        if(json_type(doc, 'ratecodeid') IN ('BIGINT', 'UBIGINT'),
            try_cast(doc ->> 'ratecodeid' AS BIGINT), NULL) AS ratecodeid,
        if(json_type(doc, 'store_and_fwd_flag') = 'VARCHAR',
            doc ->> 'store_and_fwd_flag', NULL) AS store_and_fwd_flag,
        if(json_type(doc, 'pulocationid') IN ('BIGINT', 'UBIGINT'),
            try_cast(doc ->> 'pulocationid' AS BIGINT), NULL) AS pulocationid,
        if(json_type(doc, 'dolocationid') IN ('BIGINT', 'UBIGINT'),
            try_cast(doc ->> 'dolocationid' AS BIGINT), NULL) AS dolocationid,
        if(json_type(doc, 'payment_type') IN ('BIGINT', 'UBIGINT'),
            try_cast(doc ->> 'payment_type' AS BIGINT), NULL) AS payment_type,
        if(json_type(doc, 'fare_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(doc ->> 'fare_amount' AS DOUBLE), NULL) AS fare_amount,
        if(json_type(doc, 'extra') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(doc ->> 'extra' AS DOUBLE), NULL) AS extra,
        if(json_type(doc, 'mta_tax') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(doc ->> 'mta_tax' AS DOUBLE), NULL) AS mta_tax,
        if(json_type(doc, 'tip_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(doc ->> 'tip_amount' AS DOUBLE), NULL) AS tip_amount,
        if(json_type(doc, 'tolls_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(doc ->> 'tolls_amount' AS DOUBLE), NULL) AS tolls_amount,
        if(json_type(doc, 'improvement_surcharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(doc ->> 'improvement_surcharge' AS DOUBLE), NULL) AS improvement_surcharge,
        if(json_type(doc, 'total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(doc ->> 'total_amount' AS DOUBLE), NULL) AS total_amount,
        if(json_type(doc, 'congestion_surcharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(doc ->> 'congestion_surcharge' AS DOUBLE), NULL) AS congestion_surcharge
    FROM (
        SELECT
            *,
            count(*) AS delivery_count,
            CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END
                AS doc,
            '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?' AS time_pattern
        FROM trip_feed
        GROUP BY ALL
    )
)
