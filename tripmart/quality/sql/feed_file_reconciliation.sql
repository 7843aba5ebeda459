SELECT
    tpep_pickup_datetime::DATE AS pickup_date,
    count(*) FILTER (is_sent AND is_filed) AS in_both,
    count(*) FILTER (is_filed IS NULL) AS feed_only,
    count(*) FILTER (is_sent IS NULL) AS file_only
FROM (
    SELECT DISTINCT vendorid, tpep_pickup_datetime, pulocationid, dolocationid, true AS is_sent
    FROM messages
)
FULL JOIN (
    SELECT DISTINCT vendorid, tpep_pickup_datetime, pulocationid, dolocationid, true AS is_filed
    FROM records
) USING (vendorid, tpep_pickup_datetime, pulocationid, dolocationid)
WHERE vendorid + pulocationid + dolocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
HAVING count(is_sent) > 0
