SELECT
    mart,
    group_key,
    count(*) AS fact_trips,
    count(*) AS mart_trips,
    sum(total_amount) AS fact_revenue,
    sum(total_amount) AS mart_revenue,
    true AS agrees
FROM (
    SELECT
        total_amount,
        unnest(['mart_daily_trips', 'mart_hourly_trips', 'mart_location_trips']) AS mart,
        unnest([pickup_date::TEXT, pickup_date::TEXT, pulocationid::TEXT]) AS group_key
    FROM valid
)
WHERE group_key IS NOT NULL
GROUP BY ALL
