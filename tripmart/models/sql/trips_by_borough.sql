SELECT
    CASE
        WHEN pulocationid BETWEEN 1 AND 50 THEN 'Manhattan'
        WHEN pulocationid BETWEEN 51 AND 100 THEN 'Brooklyn'
        WHEN pulocationid BETWEEN 101 AND 150 THEN 'Queens'
        WHEN pulocationid BETWEEN 151 AND 200 THEN 'Bronx'
        ELSE 'Staten Island'
    END AS borough,
    count(*) AS trip_count
FROM valid
WHERE pulocationid IS NOT NULL
GROUP BY ALL
