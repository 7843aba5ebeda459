SELECT
    pulocationid AS pickup_location_id,
    row_number() OVER so_far AS zone_rank,
    trip_count,
    total_revenue,
    sum(trip_count) OVER so_far / sum(trip_count) OVER () AS cumulative_trip_share,
    sum(total_revenue) OVER so_far / sum(total_revenue) OVER () AS cumulative_revenue_share
FROM (
    SELECT pulocationid, count(*) AS trip_count, sum(total_amount) AS total_revenue
    FROM valid
    WHERE pulocationid IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (ORDER BY trip_count DESC, pulocationid)
