WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), cells AS (
    SELECT location_id, datetime, column_name, x FROM days UNPIVOT (x FOR column_name IN (
        temp, tempmax, tempmin, feelslike, feelslikemax, feelslikemin, dew, humidity, precip, precipprob,
        precipcover, snow, snowdepth, windgust, windspeed, winddir, sealevelpressure, cloudcover, visibility,
        solarradiation, solarenergy, uvindex, severerisk, moonphase
    ))
), boxes AS (
    SELECT location_id, column_name,
        quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
        q25 - 1.5 * (q75 - q25) - 1e-9 AS low, q75 + 1.5 * (q75 - q25) + 1e-9 AS high
    FROM cells GROUP BY location_id, column_name
)
SELECT location_id, column_name, count(*) AS n_values, q25, q50, q75,
    least(min(x) FILTER (x BETWEEN low AND high), q25) AS whisker_low,
    greatest(max(x) FILTER (x BETWEEN low AND high), q75) AS whisker_high,
    count(*) FILTER (x < low) AS n_low, count(*) FILTER (x > high) AS n_high
FROM cells JOIN boxes USING (location_id, column_name) GROUP BY location_id, column_name, q25, q50, q75
