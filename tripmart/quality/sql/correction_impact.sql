WITH winners AS (
    SELECT
        *,
        coalesce(
            change_type = 'upsert'
            AND fare_amount >= 0 AND trip_distance > 0 AND total_amount > 0
            AND (fare_amount + trip_distance + total_amount)::TEXT NOT LIKE '%nan'
            AND tpep_dropoff_datetime > tpep_pickup_datetime,
            false
        ) AS adds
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
    SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid,
        count(*) AS trips, sum(total_amount) AS revenue
    FROM valid
    GROUP BY ALL
)
SELECT
    tpep_pickup_datetime::DATE AS pickup_date,
    count(*) AS correction_count,
    count(*) FILTER (trips IS NULL) AS unmatched_count,
    coalesce(sum(trips), 0)::BIGINT AS removed_trips,
    count(*) FILTER (adds) AS added_trips,
    sum(if(adds, total_amount, 0) - coalesce(revenue, 0)) AS revenue_change
FROM winners LEFT JOIN filed USING (vendorid, tpep_pickup_datetime, pulocationid, dolocationid)
GROUP BY ALL
