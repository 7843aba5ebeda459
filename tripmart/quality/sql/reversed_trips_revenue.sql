WITH charges AS (
    SELECT *, row_number() OVER (
        PARTITION BY vendorid, pickup, dropoff, pulocationid, dolocationid, total_amount
    ) AS turn
    FROM valid
),
reversals AS (
    SELECT vendorid, pickup, dropoff, pulocationid, dolocationid, -total_amount AS total_amount,
        true AS is_reversed,
        row_number() OVER (
            PARTITION BY vendorid, pickup, dropoff, pulocationid, dolocationid, records.total_amount
        ) AS turn
    FROM records
    WHERE fare_amount < 0
)
SELECT
    pickup_date,
    count(*) AS trip_count,
    sum(total_amount) AS gross_revenue,
    count(is_reversed) AS reversed_count,
    coalesce(sum(total_amount) FILTER (is_reversed), 0) AS reversed_revenue
FROM charges
LEFT JOIN reversals
    USING (vendorid, pickup, dropoff, pulocationid, dolocationid, total_amount, turn)
GROUP BY ALL
