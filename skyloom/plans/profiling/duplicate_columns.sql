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
), contents AS (
    SELECT location_id, column_name, position, list(x ORDER BY datetime) AS content
    FROM cells JOIN measures USING (column_name) GROUP BY ALL
)
SELECT location_id, column_name,
    first_value(column_name) OVER (PARTITION BY location_id, content ORDER BY position) AS same_as,
    len(content) AS n_rows
FROM contents QUALIFY same_as <> column_name
