SELECT instant::DATE AS pickup_date, count(*) AS peak_trips, instant AS peak_time
FROM (SELECT DISTINCT pickup AS instant FROM valid)
JOIN valid ON pickup <= instant AND instant < dropoff
GROUP BY instant
QUALIFY 1 = row_number() OVER (PARTITION BY instant::DATE ORDER BY count(*) DESC, instant)
