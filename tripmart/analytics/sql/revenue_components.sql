SELECT
    strftime(pickup, '%Y-%m') AS pickup_month,
    vendorid,
    component,
    coalesce(sum(charge), 0) AS amount,
    count(*) FILTER (charge > 0) AS charged_trips,
    coalesce(sum(charge), 0) / sum(total_amount) AS share_of_revenue
FROM valid
UNPIVOT INCLUDE NULLS (
    charge FOR component IN (
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        congestion_surcharge
    )
)
GROUP BY ALL
