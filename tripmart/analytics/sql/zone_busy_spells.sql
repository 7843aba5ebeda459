WITH counts AS (
    SELECT
        pulocationid AS pickup_location_id,
        date_trunc('hour', pickup) AS hour_start,
        count(*) AS trips
    FROM valid
    WHERE pulocationid IS NOT NULL AND pickup_date BETWEEN '2023-01-01' AND '2023-03-31'
    GROUP BY ALL
),
busy AS (
    SELECT * FROM counts
    QUALIFY trips * 2160 >= 2 * sum(trips) OVER (PARTITION BY pickup_location_id)
),
marked AS (
    SELECT
        *,
        hour_start - INTERVAL 1 HOUR IS DISTINCT FROM lag(hour_start) OVER zone AS opens
    FROM busy
    WINDOW zone AS (PARTITION BY pickup_location_id ORDER BY hour_start)
)
SELECT
    pickup_location_id,
    spell_start,
    count(*) AS spell_hours,
    sum(trips)::BIGINT AS trip_count,
    max(trips) AS peak_trips
FROM (
    SELECT *, max(hour_start) FILTER (opens) OVER zone AS spell_start
    FROM marked
    WINDOW zone AS (PARTITION BY pickup_location_id ORDER BY hour_start)
)
GROUP BY ALL
HAVING spell_hours >= 2
