SELECT location_id, borough, zone_name AS zone, service_zone, locationid IS NOT NULL AS in_lookup
FROM (SELECT DISTINCT unnest([pulocationid, dolocationid]) AS location_id FROM staged)
LEFT JOIN zone_lookup ON location_id = locationid
WHERE location_id IS NOT NULL
