WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), cells AS (
    SELECT location_id, datetime, column_name, x FROM hours UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        temp, feelslike, dew, humidity, precip, precipprob, snow, snowdepth, windgust, windspeed, winddir,
        sealevelpressure, cloudcover, visibility, solarradiation, solarenergy, uvindex, severerisk
    ))
), spreads AS (
    SELECT location_id, column_name, count(x) AS n_values, count(DISTINCT x) AS kinds,
        if(kinds = 1, 0, var_pop(x)) AS variance, true AS is_measure
    FROM cells GROUP BY location_id, column_name
    UNION ALL
    SELECT location_id, column_name, count(x), count(DISTINCT x), NULL, false
    FROM hours UNPIVOT INCLUDE NULLS (x FOR column_name IN (name, preciptype, conditions, icon, stations))
    GROUP BY location_id, column_name
)
SELECT location_id, column_name, n_values, variance, kinds = 1 AS is_constant, kinds <= 1 AS is_empty_or_constant,
    is_measure AND (n_values = 0 OR variance <= 0.01 + 1e-9) AS is_low_variance
FROM spreads
