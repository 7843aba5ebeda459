WITH winners AS (
    SELECT *
    FROM trip_corrections
    WHERE change_type IN ('upsert', 'delete')
        AND vendorid + pulocationid + dolocationid IS NOT NULL
        AND tpep_pickup_datetime IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, pulocationid, dolocationid
        ORDER BY issued_at DESC, correction_id DESC
    )
)
SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount,
    extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge, NULL::BIGINT AS correction_id
FROM staged
ANTI JOIN winners USING (vendorid, tpep_pickup_datetime, pulocationid, dolocationid)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, change_type, reason_text) REPLACE (
    if(trip_distance::TEXT LIKE '%nan', NULL, trip_distance) AS trip_distance,
    if(fare_amount::TEXT LIKE '%nan', NULL, fare_amount) AS fare_amount,
    if(extra::TEXT LIKE '%nan', NULL, extra) AS extra,
    if(mta_tax::TEXT LIKE '%nan', NULL, mta_tax) AS mta_tax,
    if(tip_amount::TEXT LIKE '%nan', NULL, tip_amount) AS tip_amount,
    if(tolls_amount::TEXT LIKE '%nan', NULL, tolls_amount) AS tolls_amount,
    if(improvement_surcharge::TEXT LIKE '%nan', NULL, improvement_surcharge)
        AS improvement_surcharge,
    if(total_amount::TEXT LIKE '%nan', NULL, total_amount) AS total_amount,
    if(congestion_surcharge::TEXT LIKE '%nan', NULL, congestion_surcharge) AS congestion_surcharge
)
FROM winners
WHERE change_type = 'upsert' AND if(fare_amount::TEXT LIKE '%nan', NULL, fare_amount) >= 0
