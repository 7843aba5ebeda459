WITH counts AS (
    SELECT pulocationid, date_trunc('month', pickup) AS m, count(*) AS trips
    FROM valid
    WHERE pulocationid IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.pulocationid AS pickup_location_id,
    strftime(this.m, '%Y-%m') AS pickup_month,
    this.trips AS trip_count,
    coalesce(previous.trips, 0) AS previous_count,
    this.trips / previous.trips AS growth_ratio,
    rank() OVER (PARTITION BY this.m ORDER BY this.trips DESC) AS month_rank
FROM counts AS this
LEFT JOIN counts AS previous
    ON previous.pulocationid = this.pulocationid AND previous.m = this.m - INTERVAL 1 MONTH
