WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), both_grains AS (
    SELECT location_id, 'daily' AS grain, datetime::TIMESTAMP AS datetime, temp FROM days
    UNION ALL
    SELECT location_id, 'hourly', datetime, temp FROM hours
)
SELECT location_id, grain, min(datetime) AS first_time, max(datetime) AS last_time,
    last(temp ORDER BY datetime) AS last_temp, count(*) AS n_rows
FROM both_grains GROUP BY ALL
