WITH counts AS (
    SELECT
        pulocationid AS pickup_location_id,
        date_trunc('hour', pickup) AS hour_start,
        count(*) AS trips
    FROM valid
    WHERE pulocationid IS NOT NULL AND pickup_date BETWEEN '2023-01-01' AND '2023-03-31'
    GROUP BY ALL
),
grid AS (
    SELECT pickup_location_id, hour_start, coalesce(trips, 0) AS trip_count
    FROM (
        SELECT pickup_location_id, TIMESTAMP '2023-01-01' + to_hours(unnest(range(2160)))
            AS hour_start
        FROM (SELECT DISTINCT pickup_location_id FROM counts)
    )
    LEFT JOIN counts USING (pickup_location_id, hour_start)
)
SELECT
    *,
    lag(trip_count, 1) OVER zone AS trips_hour_before,
    lag(trip_count, 24) OVER zone AS trips_day_before,
    lag(trip_count, 168) OVER zone AS trips_week_before,
    if(count(*) OVER day_before = 24, sum(trip_count) OVER day_before, NULL)::BIGINT
        AS trips_prior_24h
FROM grid
WINDOW
    zone AS (PARTITION BY pickup_location_id ORDER BY hour_start),
    day_before AS (zone ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
