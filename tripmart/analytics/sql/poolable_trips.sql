SELECT
    pulocationid AS pickup_location_id,
    count(*) AS trip_count,
    count(*) FILTER (partners > 0) AS poolable_count,
    (sum(partners) // 2)::BIGINT AS pair_count
FROM (
    SELECT pulocationid, count(*) OVER (
        PARTITION BY pulocationid, dolocationid ORDER BY pickup
        RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
    ) - 1 AS partners
    FROM valid
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
)
GROUP BY ALL
