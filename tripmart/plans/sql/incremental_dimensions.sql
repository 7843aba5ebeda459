SELECT
    dimension,
    member_key,
    min(source_month) AS first_source_month,
    if(dimension = 'zone', 1, 24)::BIGINT AS stored_rows
FROM (
    SELECT 'zone' AS dimension, unnest([pulocationid, dolocationid])::VARCHAR AS member_key,
        source_month
    FROM staged
    UNION ALL
    SELECT 'date', unnest([pickup::DATE, dropoff::DATE])::VARCHAR, source_month FROM staged
)
GROUP BY ALL
