WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), lagged AS (
    SELECT location_id, datetime,
        CASE WHEN month(datetime) IN (11, 12, 1, 2) THEN 0 WHEN month(datetime) <= 5 THEN 1
            WHEN month(datetime) <= 8 THEN 2 ELSE 3 END AS season,
        lag(humidity) OVER w AS humidity_lag_1, lag(sealevelpressure) OVER w AS pressure_lag_1
    FROM days WINDOW w AS (PARTITION BY location_id ORDER BY datetime)
)
SELECT location_id, datetime, season, humidity_lag_1,
    avg(humidity_lag_1) OVER (PARTITION BY location_id, season) AS humidity_seasonal_mean,
    humidity_lag_1 - humidity_seasonal_mean AS humidity_anomaly, pressure_lag_1,
    avg(pressure_lag_1) OVER (PARTITION BY location_id ORDER BY datetime ROWS 29 PRECEDING) AS pressure_baseline,
    pressure_lag_1 - pressure_baseline AS pressure_anomaly
FROM lagged
