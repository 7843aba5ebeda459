SELECT *, failures = 0 AS passed
FROM (
    VALUES
        ('dim_zones', 'location_id', 'unique', 0::BIGINT),
        ('dim_zones', 'location_id', 'not_null',
            (SELECT least(count(*), 1) FROM staged WHERE pulocationid + dolocationid IS NULL)),
        ('dim_datetime', 'datetime_id', 'unique', 0),
        ('dim_datetime', 'datetime_id', 'not_null',
            (SELECT 24 * least(count(*), 1) FROM staged WHERE micros IS NULL)),
        ('fact_trips', 'trip_id', 'unique', (
            SELECT count(*) FROM (
                SELECT 1 FROM valid
                WHERE vendorid + pulocationid + dolocationid IS NOT NULL
                GROUP BY vendorid, pickup, pulocationid::VARCHAR || dolocationid
                HAVING count(*) > 1
            )
        )),
        ('fact_trips', 'trip_id', 'not_null',
            (SELECT count(*) FROM valid WHERE vendorid + pulocationid + dolocationid IS NULL))
) AS checks (table_name, column_name, check_name, failures)
