SELECT
    strftime(d + to_hours(h), '%Y%m%d%H') AS datetime_id,
    h AS hour,
    day(d) AS day,
    month(d) AS month,
    year(d) AS year,
    dayofweek(d) + 1 AS weekday,
    coalesce(isodow(d) > 5, false) AS is_weekend,
    d + to_hours(h) AS datetime_timestamp
FROM (
    SELECT d, unnest(range(24)) AS h
    FROM (SELECT DISTINCT unnest([pickup::DATE, dropoff::DATE]) AS d FROM staged)
)
