WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), cells AS (
    SELECT location_id, datetime, column_name, x FROM hours UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        temp, feelslike, dew, humidity, precip, precipprob, snow, snowdepth, windgust, windspeed, winddir,
        sealevelpressure, cloudcover, visibility, solarradiation, solarenergy, uvindex, severerisk
    ))
), marked AS (
    SELECT *, datetime > (SELECT max(datetime) FROM hours) - INTERVAL 168 HOUR AS is_current FROM cells
), shares AS (
    SELECT *,
        count(x) FILTER (is_current) OVER (w ORDER BY x) / nullif(count(x) FILTER (is_current) OVER w, 0) AS p,
        count(x) FILTER (NOT is_current) OVER (w ORDER BY x) / nullif(count(x) FILTER (NOT is_current) OVER w, 0) AS q
    FROM marked WINDOW w AS (PARTITION BY column_name)
)
SELECT column_name AS feature_name, count(x) FILTER (NOT is_current) AS n_reference,
    count(x) FILTER (is_current) AS n_current, max(abs(p - q)) AS ks_statistic
FROM shares GROUP BY column_name
