WITH metered AS (
    SELECT
        vendorid,
        pickup_date,
        round(ln(fare_amount) * 1000) AS fare_step,
        floor(trip_distance * 2) AS distance_step,
        micros // 120000000 AS time_step
    FROM valid
    WHERE ratecodeid = 1 AND trip_distance <= 100 AND micros <= 180 * 60e6 AND fare_amount > 0
),
grouped AS (
    SELECT
        *,
        CASE
            WHEN count(*) OVER (PARTITION BY vendorid, distance_step, time_step) >= 10
                THEN [distance_step, time_step]
            ELSE [floor(4 * log2(distance_step + 1))]
        END AS peers
    FROM metered
),
trips AS (
    SELECT *, sign(fare_step - median(fare_step) OVER (PARTITION BY vendorid, peers)) AS side
    FROM grouped
),
splits AS (
    SELECT
        dates.vendorid,
        change_date,
        count(*) FILTER (pickup_date < change_date) AS trips_before,
        count(*) FILTER (pickup_date >= change_date) AS trips_after,
        avg(side) FILTER (pickup_date >= change_date)
            - avg(side) FILTER (pickup_date < change_date) AS step,
        greatest(stddev_pop(side), 0.1) AS spread
    FROM (SELECT DISTINCT vendorid, pickup_date AS change_date FROM trips) AS dates
    JOIN trips ON dates.vendorid IS NOT DISTINCT FROM trips.vendorid
    GROUP BY ALL
    HAVING least(trips_before, trips_after) >= 30
),
best AS (
    SELECT *, step / spread / sqrt(1 / trips_before + 1 / trips_after) AS z_score
    FROM splits
    QUALIFY 1 = row_number() OVER (PARTITION BY vendorid ORDER BY abs(z_score) DESC, change_date)
),
rises AS (
    SELECT
        best.vendorid,
        peers,
        median(fare_step) FILTER (pickup_date >= change_date)
            - median(fare_step) FILTER (pickup_date < change_date) AS rise,
        least(
            count(*) FILTER (pickup_date >= change_date),
            count(*) FILTER (pickup_date < change_date)
        ) AS weight
    FROM best
    JOIN trips ON best.vendorid IS NOT DISTINCT FROM trips.vendorid
    GROUP BY ALL
),
ratios AS (
    SELECT vendorid, exp(median(rise) / 1000) AS fare_ratio
    FROM (SELECT vendorid, rise, unnest(range(weight)) FROM rises)
    GROUP BY vendorid
)
SELECT
    best.vendorid,
    change_date,
    trips_before,
    trips_after,
    fare_ratio,
    z_score,
    abs(z_score) >= 5 AS is_significant
FROM best
LEFT JOIN ratios ON best.vendorid IS NOT DISTINCT FROM ratios.vendorid
