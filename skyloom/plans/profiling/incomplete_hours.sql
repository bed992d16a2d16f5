WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), measures AS (
    SELECT column_name, row_number() OVER () AS position
    FROM (DESCRIBE hourly_obs) WHERE column_type = 'DOUBLE'
), cells AS (
    SELECT location_id, datetime, column_name, x FROM hours UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        temp, feelslike, dew, humidity, precip, precipprob, snow, snowdepth, windgust, windspeed, winddir,
        sealevelpressure, cloudcover, visibility, solarradiation, solarenergy, uvindex, severerisk
    ))
)
SELECT location_id, datetime, list(column_name ORDER BY position) AS missing_columns
FROM cells JOIN measures USING (column_name)
WHERE x IS NULL AND column_name <> 'severerisk'
GROUP BY location_id, datetime
