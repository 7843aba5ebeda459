WITH known AS (
    SELECT *, unnest(['reported', 'restated', 'latest']) AS report
    FROM trip_corrections, (
        SELECT min(correction_id) + (max(correction_id) + 1 - min(correction_id)) // 2 AS first_late
        FROM trip_corrections
    )
),
winners AS (
    SELECT *
    FROM known
    WHERE change_type IN ('upsert', 'delete')
        AND vendorid + pulocationid + dolocationid IS NOT NULL
        AND tpep_pickup_datetime IS NOT NULL
        AND (report = 'latest' OR issued_at <= TIMESTAMP '2023-03-01')
        AND (report != 'reported' OR correction_id < first_late)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY report, vendorid, tpep_pickup_datetime, pulocationid, dolocationid
        ORDER BY issued_at DESC, correction_id DESC
    )
),
filed AS (
    SELECT *, 'reported' AS report FROM raw_trips WHERE source_month < '2023-03'
    UNION ALL BY NAME
    SELECT *, unnest(['restated', 'latest']) AS report
    FROM raw_trips
    WHERE source_month NOT IN (SELECT source_month FROM reissued_trips)
    UNION ALL BY NAME
    SELECT *, unnest(['restated', 'latest']) AS report FROM reissued_trips
),
corrected AS (
    SELECT *
    FROM filed
    ANTI JOIN winners USING (report, vendorid, tpep_pickup_datetime, pulocationid, dolocationid)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE change_type = 'upsert'
)
SELECT
    tpep_pickup_datetime::DATE AS pickup_date,
    count(*) FILTER (report = 'reported') AS reported_trip_count,
    sum(if(report = 'reported', total_amount, 0)) AS reported_total_revenue,
    count(*) FILTER (report = 'restated') AS restated_trip_count,
    sum(if(report = 'restated', total_amount, 0)) AS restated_total_revenue,
    count(*) FILTER (report = 'latest') AS latest_trip_count,
    sum(if(report = 'latest', total_amount, 0)) AS latest_total_revenue
FROM corrected
WHERE fare_amount >= 0 AND trip_distance > 0 AND total_amount > 0
    AND (fare_amount + trip_distance + total_amount)::TEXT NOT LIKE '%nan'
    AND tpep_dropoff_datetime > tpep_pickup_datetime
GROUP BY ALL
