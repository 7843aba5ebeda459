SELECT
    sender_id,
    within_minutes::BIGINT AS within_minutes,
    count(*) AS message_count,
    count(*) FILTER (published_at <= tpep_dropoff_datetime + to_minutes(within_minutes))
        AS arrived_count,
    arrived_count / message_count AS arrived_share
FROM (SELECT *, unnest([1, 5, 15, 60, 120, 360, 1440]) AS within_minutes FROM messages)
WHERE tpep_dropoff_datetime IS NOT NULL
GROUP BY 1, 2
