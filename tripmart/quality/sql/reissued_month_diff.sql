WITH versions AS (
    SELECT * EXCLUDE (airport_fee) REPLACE (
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
            AS congestion_surcharge
    )
    FROM (
        SELECT *, false AS is_new FROM raw_trips
        WHERE source_month IN (SELECT source_month FROM reissued_trips)
        UNION ALL BY NAME
        SELECT *, true AS is_new FROM reissued_trips
    )
),
before AS (SELECT * EXCLUDE (is_new) FROM versions WHERE NOT is_new),
after AS (SELECT * EXCLUDE (is_new) FROM versions WHERE is_new)
SELECT
    source_month,
    tpep_pickup_datetime::DATE AS pickup_date,
    count(*) FILTER (fate = 'kept') AS kept_rows,
    count(*) FILTER (fate = 'removed') AS removed_rows,
    count(*) FILTER (fate = 'added') AS added_rows
FROM (
    SELECT *, 'kept' AS fate FROM (FROM before INTERSECT ALL FROM after)
    UNION ALL
    SELECT *, 'removed' FROM (FROM before EXCEPT ALL FROM after)
    UNION ALL
    SELECT *, 'added' FROM (FROM after EXCEPT ALL FROM before)
)
GROUP BY ALL
