WITH pointers AS (
    SELECT 'pickup_location_id' AS column_name, pulocationid AS id FROM valid
    UNION ALL
    SELECT 'dropoff_location_id', dolocationid FROM valid
),
zones AS (
    SELECT
        column_name,
        count(*) FILTER (id IS NULL) AS null_rows,
        count(id) FILTER (locationid IS NULL) AS orphan_rows,
        count(DISTINCT id) FILTER (locationid IS NULL) AS orphan_values
    FROM pointers LEFT JOIN zone_lookup ON id = locationid
    GROUP BY ALL
)
SELECT
    column_name,
    parent_table,
    coalesce(null_rows, 0) AS null_rows,
    if(parent_table = 'zone_lookup', coalesce(orphan_rows, 0), 0) AS orphan_rows,
    if(parent_table = 'zone_lookup', coalesce(orphan_values, 0), 0) AS orphan_values
FROM (
    VALUES
        ('pickup_datetime_id', 'dim_datetime'), ('dropoff_datetime_id', 'dim_datetime'),
        ('pickup_location_id', 'dim_zones'), ('dropoff_location_id', 'dim_zones'),
        ('pickup_location_id', 'zone_lookup'), ('dropoff_location_id', 'zone_lookup')
) AS checks (column_name, parent_table)
LEFT JOIN zones USING (column_name)
