SELECT
    payment_type,
    hour(pickup) AS hour_of_day,
    count(*) AS trip_count,
    count(*) FILTER (tip_amount > 0) AS tipped_count,
    sum(tip_amount) FILTER (is_rated) / sum(fare_amount) FILTER (is_rated) AS tip_rate,
    median(tip_amount / fare_amount) FILTER (is_rated) AS median_tip_rate
FROM (SELECT *, fare_amount > 0 AND tip_amount IS NOT NULL AS is_rated FROM valid)
GROUP BY ALL
