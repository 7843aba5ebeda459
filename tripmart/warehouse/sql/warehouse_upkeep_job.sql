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
filed AS (
    SELECT
        *,
        if(source_month < '2023-03', 1, 3) AS first_run,
        if(source_month IN (SELECT source_month FROM reissued_trips), 3, 5) AS last_run
    FROM raw_trips
    UNION ALL BY NAME
    SELECT *, 4 AS first_run, 5 AS last_run FROM reissued_trips
    UNION ALL BY NAME
    SELECT *, 5 AS first_run, 5 AS last_run FROM archive_trips
),
trips AS (
    SELECT filed.* REPLACE (if(correction_id IS NULL, last_run, 1) AS last_run)
    FROM filed LEFT JOIN winners USING (vendorid, tpep_pickup_datetime, pulocationid, dolocationid)
    UNION ALL BY NAME
    SELECT *, 2 AS first_run, 5 AS last_run FROM winners WHERE change_type = 'upsert'
),
states AS (
    SELECT *, unnest(range(first_run, last_run + 1)) AS run_number
    FROM trips
    WHERE fare_amount >= 0 AND trip_distance > 0 AND total_amount > 0
        AND (fare_amount + trip_distance + total_amount)::TEXT NOT LIKE '%nan'
        AND tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT run_number, mart, group_key, count(*) AS trip_count, sum(total_amount) AS total_revenue
FROM (
    SELECT
        *,
        unnest(['daily', 'hourly', 'location']) AS mart,
        unnest([
            tpep_pickup_datetime::DATE::VARCHAR,
            strftime(tpep_pickup_datetime, '%Y%m%d%H'),
            pulocationid::VARCHAR
        ]) AS group_key
    FROM states
)
WHERE group_key IS NOT NULL
GROUP BY ALL
