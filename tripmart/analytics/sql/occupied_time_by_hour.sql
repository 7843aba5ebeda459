SELECT
    hour_start,
    count(*) AS active_trips,
    sum(date_diff(
        'microsecond', greatest(pickup, hour_start), least(dropoff, hour_start + INTERVAL 1 HOUR)
    )) / 1e6 AS occupied_seconds
FROM (SELECT TIMESTAMP '2023-01-01' + to_hours(range) AS hour_start FROM range(2160))
JOIN valid ON pickup < hour_start + INTERVAL 1 HOUR AND dropoff > hour_start
GROUP BY ALL
