-- A state is 0 at first. The double load adds 1 to it, and the reissue 2.
WITH offered AS (
    SELECT *, false AS is_new, unnest(if(is_replaced, [0, 1], [0, 1, 2, 3])) AS state
    FROM (
        SELECT *, source_month IN (SELECT source_month FROM reissued_trips) AS is_replaced
        FROM raw_trips
    )
    UNION ALL BY NAME
    SELECT *, false AS is_replaced, true AS is_new, unnest([1, 2, 3, 3]) AS state
    FROM reissued_trips
),
trips AS (
    SELECT
        *,
        tpep_pickup_datetime::DATE AS pickup_date,
        vendorid || ' ' || tpep_pickup_datetime || ' ' || pulocationid || dolocationid AS id
    FROM offered
    WHERE fare_amount >= 0 AND trip_distance > 0 AND total_amount > 0
        AND (fare_amount + trip_distance + total_amount)::TEXT NOT LIKE '%nan'
        AND tpep_dropoff_datetime > tpep_pickup_datetime
),
ids AS (
    SELECT state, pickup_date, count(*) AS n, if(id IS NULL, n, (n > 1)::INT) AS failures
    FROM trips
    GROUP BY state, pickup_date, id
),
touched AS (
    SELECT 'double load' AS delivery_id, pickup_date FROM trips WHERE is_new
    UNION
    SELECT 'reissue', pickup_date FROM trips WHERE is_new OR is_replaced
),
figures AS (
    SELECT
        delivery_id,
        earlier,
        pickup_date,
        sum(if(state = earlier, n, 0))::BIGINT AS trips_before,
        sum(if(state = earlier, failures, 0))::BIGINT AS failures_before,
        sum(if(state = later, n, 0))::BIGINT AS trips_after,
        sum(if(state = later, failures, 0))::BIGINT AS failures_after
    FROM (VALUES ('double load', 0, 1), ('reissue', 0, 2), ('reissue', 1, 3))
        steps(delivery_id, earlier, later)
    JOIN touched USING (delivery_id)
    JOIN ids USING (pickup_date)
    GROUP BY ALL
),
judged AS (
    SELECT
        delivery_id,
        earlier,
        CASE
            WHEN 100 * sum(failures_after - failures_before) > 15 * sum(trips_after)
                THEN 'too many key failures'
            WHEN 10 * sum(trips_before - trips_after) > sum(trips_before) THEN 'too many lost trips'
            ELSE 'accepted'
        END AS outcome
    FROM figures
    GROUP BY ALL
)
SELECT delivery_id, outcome, pickup_date, trips_before, failures_before, trips_after, failures_after
FROM figures JOIN judged USING (delivery_id, earlier)
WHERE delivery_id = 'double load' OR earlier = (
    SELECT count(*) FROM judged WHERE delivery_id = 'double load' AND outcome = 'accepted'
)
