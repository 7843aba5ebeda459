WITH RECURSIVE points AS (
    SELECT *, row_number() OVER (ORDER BY vendorid, pulocationid, dolocationid, pickup, dropoff)
        AS id
    FROM (
        SELECT vendorid, pulocationid, dolocationid, pickup, dropoff, count(*) AS records
        FROM valid
        WHERE vendorid + pulocationid + dolocationid IS NOT NULL
        GROUP BY ALL
    )
),
links AS (
    SELECT a.id AS a, b.id AS b
    FROM points AS a JOIN points AS b USING (vendorid, pulocationid, dolocationid)
    WHERE abs(date_diff('microsecond', a.pickup, b.pickup)) <= 5000000
        AND abs(date_diff('microsecond', a.dropoff, b.dropoff)) <= 5000000
),
reachable AS (
    SELECT a AS id, b AS other FROM links
    UNION
    SELECT id, b FROM reachable JOIN links ON other = a
)
SELECT
    vendorid,
    pulocationid,
    dolocationid,
    arg_min(pickup, id) AS first_pickup,
    arg_min(dropoff, id) AS first_dropoff,
    max(pickup) AS last_pickup,
    sum(records)::BIGINT AS record_count
FROM points JOIN (SELECT id, min(other) AS root FROM reachable GROUP BY id) USING (id)
GROUP BY vendorid, pulocationid, dolocationid, root
HAVING record_count > 1
