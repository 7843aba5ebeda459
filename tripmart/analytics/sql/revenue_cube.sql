SELECT
    coalesce(m, 'ALL') AS pickup_month,
    coalesce(b, 'ALL') AS borough,
    coalesce(d, 'ALL') AS day_type,
    count(*) AS trip_count,
    sum(total_amount) AS total_revenue,
    avg(fare_amount) AS avg_fare,
    count(DISTINCT pulocationid || '>' || dolocationid) AS route_count
FROM (
    SELECT
        *,
        strftime(pickup, '%Y-%m') AS m,
        CASE
            WHEN pulocationid BETWEEN 1 AND 50 THEN 'Manhattan'
            WHEN pulocationid BETWEEN 51 AND 100 THEN 'Brooklyn'
            WHEN pulocationid BETWEEN 101 AND 150 THEN 'Queens'
            WHEN pulocationid BETWEEN 151 AND 200 THEN 'Bronx'
            ELSE 'Staten Island'
        END AS b,
        if(isodow(pickup) > 5, 'weekend', 'weekday') AS d
    FROM valid
)
GROUP BY CUBE (m, b, d)
HAVING trip_count > 0
