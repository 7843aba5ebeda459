SELECT
    location_id,
    CASE
        WHEN location_id BETWEEN 1 AND 50 THEN 'Manhattan'
        WHEN location_id BETWEEN 51 AND 100 THEN 'Brooklyn'
        WHEN location_id BETWEEN 101 AND 150 THEN 'Queens'
        WHEN location_id BETWEEN 151 AND 200 THEN 'Bronx'
        ELSE 'Staten Island'
    END AS borough,
    'Zone ' || location_id AS zone
FROM (SELECT DISTINCT unnest([pulocationid, dolocationid]) AS location_id FROM staged)
