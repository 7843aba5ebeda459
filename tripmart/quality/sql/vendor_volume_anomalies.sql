WITH series AS (
    SELECT vendorid, pickup_date, count(pickup) AS trip_count
    FROM (
        SELECT vendorid, DATE '2023-01-01' + unnest(range(90))::INTEGER AS pickup_date
        FROM (SELECT DISTINCT vendorid FROM staged WHERE vendorid IS NOT NULL)
    )
    LEFT JOIN staged USING (vendorid, pickup_date)
    GROUP BY ALL
)
SELECT
    *,
    median(trip_count) OVER (
        PARTITION BY vendorid ORDER BY pickup_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    ) AS usual_count,
    CASE
        WHEN trip_count < usual_count / 2 THEN 'low'
        WHEN trip_count > usual_count * 2 THEN 'high'
        ELSE 'normal'
    END AS status
FROM series
QUALIFY pickup_date >= '2023-01-15'
