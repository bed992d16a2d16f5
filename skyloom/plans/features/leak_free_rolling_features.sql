WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), lengths AS (
    SELECT *, epoch(sunset - sunrise) / 3600 AS daylength_hours FROM days
), cells AS (
    SELECT location_id, datetime, column_name, x FROM lengths UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        humidity, windspeed, precip, solarradiation, cloudcover, precipcover, daylength_hours
    ))
)
SELECT location_id, datetime, column_name,
    avg(x) OVER w3 AS roll3d_mean, stddev_samp(x) OVER w3 AS roll3d_std,
    min(x) OVER w3 AS roll3d_min, max(x) OVER w3 AS roll3d_max,
    avg(x) OVER w7 AS roll7d_mean, stddev_samp(x) OVER w7 AS roll7d_std,
    min(x) OVER w7 AS roll7d_min, max(x) OVER w7 AS roll7d_max,
    avg(x) OVER w14 AS roll14d_mean, stddev_samp(x) OVER w14 AS roll14d_std,
    min(x) OVER w14 AS roll14d_min, max(x) OVER w14 AS roll14d_max,
    avg(x) OVER w21 AS roll21d_mean, stddev_samp(x) OVER w21 AS roll21d_std,
    min(x) OVER w21 AS roll21d_min, max(x) OVER w21 AS roll21d_max,
    avg(x) OVER w30 AS roll30d_mean, stddev_samp(x) OVER w30 AS roll30d_std,
    min(x) OVER w30 AS roll30d_min, max(x) OVER w30 AS roll30d_max,
    avg(x) OVER w60 AS roll60d_mean, stddev_samp(x) OVER w60 AS roll60d_std,
    min(x) OVER w60 AS roll60d_min, max(x) OVER w60 AS roll60d_max,
    avg(x) OVER w90 AS roll90d_mean, stddev_samp(x) OVER w90 AS roll90d_std,
    min(x) OVER w90 AS roll90d_min, max(x) OVER w90 AS roll90d_max
FROM cells
WINDOW series AS (PARTITION BY location_id, column_name ORDER BY datetime),
    w3 AS (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    w7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    w14 AS (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
    w21 AS (series ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING),
    w30 AS (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
    w60 AS (series ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING),
    w90 AS (series ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING)
