WITH counting AS (
    SELECT *
    FROM trip_corrections
    WHERE change_type IN ('upsert', 'delete')
        AND vendorid + pulocationid + dolocationid IS NOT NULL
        AND tpep_pickup_datetime IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, pulocationid, dolocationid, issued_at
        ORDER BY correction_id DESC
    )
),
first_issues AS (
    SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid, min(issued_at) AS valid_to
    FROM counting
    GROUP BY ALL
),
filed AS (
    SELECT * FROM raw_trips WHERE source_month NOT IN (SELECT source_month FROM reissued_trips)
    UNION ALL BY NAME
    SELECT * FROM reissued_trips
),
versions AS (
    SELECT *
    FROM filed
    LEFT JOIN first_issues USING (vendorid, tpep_pickup_datetime, pulocationid, dolocationid)
    UNION ALL BY NAME
    SELECT
        *,
        lead(issued_at) OVER (
            PARTITION BY vendorid, tpep_pickup_datetime, pulocationid, dolocationid
            ORDER BY issued_at
        ) AS valid_to
    FROM counting
    QUALIFY change_type = 'upsert'
)
SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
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
    correction_id, issued_at AS valid_from, valid_to, source_month AS source_file
FROM versions
WHERE fare_amount >= 0 AND fare_amount::TEXT NOT LIKE '%nan'
