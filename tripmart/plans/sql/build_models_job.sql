SELECT
    'dim_zones' AS table_name,
    count(*) AS row_count,
    NULL::BIGINT AS trip_count,
    NULL::DOUBLE AS total_revenue
FROM (SELECT DISTINCT unnest([pulocationid, dolocationid]) FROM staged)
UNION ALL
SELECT 'dim_datetime', 24 * count(*), NULL, NULL
FROM (SELECT DISTINCT unnest([pickup::DATE, dropoff::DATE]) FROM staged)
UNION ALL
SELECT 'fact_trips', count(*), count(*), coalesce(sum(total_amount), 0) FROM valid
UNION ALL
SELECT 'mart_daily_trips', count(DISTINCT pickup_date), count(*), coalesce(sum(total_amount), 0)
FROM valid
UNION ALL
SELECT
    'mart_hourly_trips',
    count(DISTINCT date_trunc('hour', pickup)),
    count(*),
    coalesce(sum(total_amount), 0)
FROM valid
UNION ALL
SELECT 'mart_location_trips', count(DISTINCT pulocationid), count(*), coalesce(sum(total_amount), 0)
FROM valid
WHERE pulocationid IS NOT NULL
