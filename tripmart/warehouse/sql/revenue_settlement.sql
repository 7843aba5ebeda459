-- Merges anew, for each date and report, the corrections issued by then. Report 0 is the latest.
WITH reports AS (
    SELECT unnest([0, 1, 7, 30, 90]) AS days_after
),
usable AS (
    SELECT *, tpep_pickup_datetime::DATE AS pickup_date
    FROM trip_corrections
    WHERE change_type IN ('upsert', 'delete')
        AND vendorid + pulocationid + dolocationid IS NOT NULL
        AND tpep_pickup_datetime IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, pulocationid, dolocationid, issued_at
        ORDER BY correction_id DESC
    )
),
valid_upserts AS (
    SELECT *
    FROM usable
    WHERE change_type = 'upsert'
        AND fare_amount >= 0 AND trip_distance > 0 AND total_amount > 0
        AND (fare_amount + trip_distance + total_amount)::TEXT NOT LIKE '%nan'
        AND tpep_dropoff_datetime > tpep_pickup_datetime
),
winners AS (
    SELECT *
    FROM usable, reports
    WHERE days_after = 0 OR issued_at <= pickup_date + days_after
    QUALIFY 1 = row_number() OVER (
        PARTITION BY days_after, vendorid, tpep_pickup_datetime, pulocationid, dolocationid
        ORDER BY issued_at DESC
    )
),
reported AS (
    SELECT pickup_date, days_after, total_amount
    FROM (SELECT * FROM valid, reports)
    ANTI JOIN winners
        USING (days_after, vendorid, tpep_pickup_datetime, pulocationid, dolocationid)
    UNION ALL
    SELECT pickup_date, days_after, total_amount
    FROM winners SEMI JOIN valid_upserts USING (correction_id)
    UNION ALL
    SELECT pickup_date, days_after, NULL
    FROM (SELECT pickup_date FROM valid UNION SELECT pickup_date FROM valid_upserts), reports
),
totals AS (
    SELECT
        pickup_date,
        days_after::BIGINT AS days_after,
        count(total_amount) AS trip_count,
        coalesce(sum(total_amount), 0) AS total_revenue
    FROM reported
    GROUP BY ALL
)
SELECT
    totals.*,
    latest.trip_count AS latest_trip_count,
    latest.total_revenue AS latest_total_revenue
FROM totals JOIN totals AS latest USING (pickup_date)
WHERE totals.days_after > 0 AND latest.days_after = 0
