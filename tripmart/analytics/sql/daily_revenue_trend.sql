WITH days AS (SELECT pickup_date AS d, sum(total_amount) AS revenue FROM valid GROUP BY ALL)
SELECT
    d AS pickup_date,
    revenue AS total_revenue,
    (SELECT sum(revenue) / 7 FROM days WHERE d BETWEEN today.d - 6 AND today.d) AS revenue_7d_avg,
    (SELECT revenue FROM days WHERE d = today.d - 7) AS revenue_week_before,
    (SELECT sum(revenue) FROM days WHERE d BETWEEN date_trunc('month', today.d) AND today.d)
        AS revenue_month_to_date
FROM days AS today
