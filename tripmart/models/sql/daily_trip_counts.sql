SELECT pickup_date, count(*) AS trip_count FROM valid GROUP BY ALL
