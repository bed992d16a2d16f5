WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), cells AS (
    SELECT location_id, datetime, unnest(range(8)) AS measure,
        unnest([humidity, windspeed, precip, solarradiation, cloudcover, precipcover,
            epoch(sunset - sunrise) / 3600, dew]) AS x
    FROM days
), pasts AS (
    SELECT *, list_reverse(list(x) OVER (PARTITION BY location_id, measure ORDER BY datetime ROWS 89 PRECEDING))
        AS past
    FROM cells
), history AS (
    SELECT location_id, datetime,
        flatten(list([past[k + 1] FOR k IN [1, 2, 3, 7]] ORDER BY measure)) AS lags,
        flatten(list([if(list_count(past[:w]) = w, list_avg(past[:w]), NULL) FOR w IN [3, 7, 14, 60, 90]]
            ORDER BY measure)) AS roll_means,
        flatten(list([if(list_count(past[:w]) = w, list_stddev_samp(past[:w]), NULL) FOR w IN [3, 7, 14, 60, 90]]
            ORDER BY measure)) AS roll_stds
    FROM pasts GROUP BY ALL
), winds AS (
    SELECT *, (winddir % 360 + 360) % 360 AS angle, windspeed AS speed FROM days
)
SELECT location_id, datetime, temp, dew, humidity, precip, precipcover, windspeed, sealevelpressure, cloudcover,
    solarradiation, conditions,
    month(datetime)::INT AS month, dayofyear(datetime)::INT AS dayofyear, isodow(datetime)::INT - 1 AS dow,
    sin(2 * pi() * dayofyear(datetime) / 365.25) AS doy_sin,
    cos(2 * pi() * dayofyear(datetime) / 365.25) AS doy_cos,
    epoch(sunset - sunrise) / 3600 AS daylength_hours,
    sin(2 * pi() * dayofyear(sunrise) / 365.25) AS season_sin,
    cos(2 * pi() * dayofyear(sunrise) / 365.25) AS season_cos,
    coalesce(angle BETWEEN 20 AND 80, false)::INT AS monsoon_ne,
    coalesce(angle BETWEEN 200 AND 260, false)::INT AS monsoon_sw,
    (angle IS NOT NULL)::INT - monsoon_ne - monsoon_sw AS monsoon_other,
    coalesce(sin(radians(angle)), 0) AS winddir_sin, coalesce(cos(radians(angle)), 0) AS winddir_cos,
    -speed * winddir_sin AS u_wind, -speed * winddir_cos AS v_wind, (speed <= 0.5)::INT AS is_calm,
    lags, roll_means, roll_stds
FROM winds JOIN history USING (location_id, datetime)
WHERE temp IS NOT NULL AND sealevelpressure IS NOT NULL AND conditions IS NOT NULL
    AND list_count(lags || roll_means || roll_stds) = 112
