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
), patterns AS (
    SELECT location_id, coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (x IS NULL), '') AS pattern,
        (count(*) - count(x))::INT AS n_columns
    FROM cells JOIN measures USING (column_name) GROUP BY location_id, datetime
)
SELECT pattern, n_columns, n_columns > 0 AS any_missing, count(*) AS n_rows,
    count(DISTINCT location_id) AS n_locations, count(*) / (SELECT count(*) FROM hours) AS share
FROM patterns GROUP BY pattern, n_columns
