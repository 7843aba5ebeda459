SELECT
    is_weekend,
    hour_of_day,
    row_number() OVER (slot ORDER BY trip_count DESC, pulocationid) AS zone_rank,
    pulocationid AS pickup_location_id,
    trip_count,
    trip_count / sum(trip_count) OVER slot AS share_of_slot
FROM (
    SELECT isodow(pickup) > 5 AS is_weekend, hour(pickup) AS hour_of_day, pulocationid,
        count(*) AS trip_count
    FROM valid
    WHERE pulocationid IS NOT NULL
    GROUP BY ALL
)
WINDOW slot AS (PARTITION BY is_weekend, hour_of_day)
QUALIFY zone_rank <= 5
