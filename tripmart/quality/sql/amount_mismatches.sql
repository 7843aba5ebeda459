SELECT
    source_month,
    vendorid,
    count(*) AS trip_count,
    count(*) FILTER (gap > 0.005) AS over_count,
    count(*) FILTER (gap < -0.005) AS under_count,
    coalesce(sum(gap) FILTER (gap > 0.005), 0) AS over_amount,
    coalesce(sum(-gap) FILTER (gap < -0.005), 0) AS under_amount
FROM (
    SELECT *, total_amount - list_sum([
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        congestion_surcharge, airport_fee
    ]) AS gap
    FROM valid
)
GROUP BY ALL
