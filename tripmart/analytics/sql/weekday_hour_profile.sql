SELECT
    dayofweek(hour_start) + 1 AS weekday,
    hour(hour_start) AS hour_of_day,
    sum(trips)::BIGINT AS trip_count,
    avg(trips) AS avg_trips,
    max(trips) AS max_trips
FROM (
    SELECT hour_start, count(pickup) AS trips
    FROM (SELECT TIMESTAMP '2023-01-01' + to_hours(range) AS hour_start FROM range(2160))
    LEFT JOIN valid ON hour_start = date_trunc('hour', pickup)
    GROUP BY ALL
)
GROUP BY ALL
