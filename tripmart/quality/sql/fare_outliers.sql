SELECT
    vendorid, tpep_pickup_datetime, pulocationid, dolocationid, ratecodeid, trip_distance,
    fare_amount,
    quantile_disc(fare_amount, 0.25) OVER peers AS q1_fare,
    quantile_disc(fare_amount, 0.75) OVER peers AS q3_fare
FROM valid
WINDOW peers AS (PARTITION BY ratecodeid, floor(trip_distance))
QUALIFY count(*) OVER peers >= 20
    AND greatest(q1_fare - fare_amount, fare_amount - q3_fare) > 3 * (q3_fare - q1_fare) + 0.005
