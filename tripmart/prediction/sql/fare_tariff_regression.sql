-- By partialling out: the slope on minutes is that between the parts of fare and minutes
-- which distance does not explain.
WITH trips AS (
    SELECT strftime(pickup, '%Y-%m') AS pickup_month, vendorid,
        trip_distance AS miles, micros / 60e6 AS minutes, fare_amount AS fare
    FROM valid
    WHERE ratecodeid = 1 AND trip_distance <= 100 AND micros <= 180 * 60e6
),
partialled AS (
    SELECT
        *,
        fare - regr_intercept(fare, miles) OVER g - regr_slope(fare, miles) OVER g * miles
            AS fare_left,
        minutes - regr_intercept(minutes, miles) OVER g - regr_slope(minutes, miles) OVER g * miles
            AS minutes_left
    FROM trips
    WINDOW g AS (PARTITION BY pickup_month, vendorid)
),
sloped AS (
    SELECT *, if(
        var_pop(minutes_left) OVER g > 1e-12 * var_pop(minutes) OVER g,
        nullif(regr_slope(fare_left, minutes_left) OVER g, 'NaN'),
        NULL
    ) AS slope
    FROM partialled
    WINDOW g AS (PARTITION BY pickup_month, vendorid)
)
SELECT
    pickup_month,
    vendorid,
    count(*) AS trip_count,
    regr_intercept(fare - slope * minutes, miles) AS base_fare,
    regr_slope(fare - slope * minutes, miles) AS per_mile,
    any_value(slope) AS per_minute,
    sqrt(avg((fare_left - slope * minutes_left) ** 2)) AS rmse
FROM sloped
GROUP BY ALL
HAVING trip_count >= 30
