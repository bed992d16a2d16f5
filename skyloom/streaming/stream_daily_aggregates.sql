WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
)
SELECT location_id, datetime::DATE AS obs_date, count(*) AS n_hours,
    avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max, avg(humidity) AS humidity_mean,
    sum(precip) AS precip_sum, count(*) FILTER (precip > 0) AS rain_hours
FROM hours GROUP BY ALL
