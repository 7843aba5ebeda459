WITH winners AS (
    SELECT * REPLACE (if(tip_amount::TEXT LIKE '%nan', NULL, tip_amount) AS tip_amount)
    FROM trip_corrections
    WHERE change_type IN ('upsert', 'delete')
        AND vendorid + pulocationid + dolocationid IS NOT NULL
        AND tpep_pickup_datetime IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, pulocationid, dolocationid
        ORDER BY issued_at DESC, correction_id DESC
    )
),
corrected AS (
    SELECT *
    FROM valid ANTI JOIN winners USING (vendorid, tpep_pickup_datetime, pulocationid, dolocationid)
    UNION ALL BY NAME
    SELECT *
    FROM winners
    WHERE change_type = 'upsert'
        AND fare_amount >= 0 AND trip_distance > 0 AND total_amount > 0
        AND (fare_amount + trip_distance + total_amount)::TEXT NOT LIKE '%nan'
        AND tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT
    mart,
    group_key,
    count(*) AS trip_count,
    avg(trip_distance) AS avg_distance,
    avg(fare_amount) AS avg_fare,
    avg(tip_amount) AS avg_tip,
    avg(total_amount) AS avg_total,
    sum(total_amount) AS total_revenue
FROM (
    SELECT
        *,
        unnest(['daily', 'hourly', 'location']) AS mart,
        unnest([
            tpep_pickup_datetime::DATE::VARCHAR,
            strftime(tpep_pickup_datetime, '%Y%m%d%H'),
            pulocationid::VARCHAR
        ]) AS group_key
    FROM corrected
)
WHERE group_key IS NOT NULL
GROUP BY ALL
