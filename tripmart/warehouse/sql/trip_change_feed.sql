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
),
republished AS (
    SELECT *, 1 AS sign FROM reissued_trips
    UNION ALL BY NAME
    SELECT *, -1 AS sign
    FROM raw_trips
    WHERE source_month IN (SELECT source_month FROM reissued_trips)
),
signed AS (
    SELECT *, 'corrections' AS delivery, -1 AS sign
    FROM raw_trips
    SEMI JOIN winners USING (vendorid, tpep_pickup_datetime, pulocationid, dolocationid)
    UNION ALL BY NAME
    SELECT *, 'corrections' AS delivery, 1 AS sign FROM winners WHERE change_type = 'upsert'
    UNION ALL BY NAME
    SELECT *, 'reissue' AS delivery
    FROM republished
    ANTI JOIN winners USING (vendorid, tpep_pickup_datetime, pulocationid, dolocationid)
)
SELECT
    delivery, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    if(trip_distance::TEXT LIKE '%nan', NULL, trip_distance) AS trip_distance,
    ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount,
    if(extra::TEXT LIKE '%nan', NULL, extra) AS extra,
    if(mta_tax::TEXT LIKE '%nan', NULL, mta_tax) AS mta_tax,
    if(tip_amount::TEXT LIKE '%nan', NULL, tip_amount) AS tip_amount,
    if(tolls_amount::TEXT LIKE '%nan', NULL, tolls_amount) AS tolls_amount,
    if(improvement_surcharge::TEXT LIKE '%nan', NULL, improvement_surcharge)
        AS improvement_surcharge,
    if(total_amount::TEXT LIKE '%nan', NULL, total_amount) AS total_amount,
    if(congestion_surcharge::TEXT LIKE '%nan', NULL, congestion_surcharge) AS congestion_surcharge,
    tpep_pickup_datetime::DATE AS pickup_date,
    sum(sign)::BIGINT AS copies
FROM signed
WHERE fare_amount >= 0 AND fare_amount::TEXT NOT LIKE '%nan'
GROUP BY ALL
HAVING copies != 0
