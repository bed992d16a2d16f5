WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
)
SELECT location_id, datetime,
    sin(2 * pi() * month(datetime) / 12) AS month_sin,
    cos(2 * pi() * month(datetime) / 12) AS month_cos,
    sin(2 * pi() * dayofyear(datetime) / 365.25) AS day_sin,
    cos(2 * pi() * dayofyear(datetime) / 365.25) AS day_cos,
    isodow(datetime)::INT - 1 AS day_of_week,
    CASE WHEN month(datetime) IN (11, 12, 1, 2) THEN 0 WHEN month(datetime) <= 5 THEN 1
        WHEN month(datetime) <= 8 THEN 2 ELSE 3 END AS season,
    (month(datetime) BETWEEN 5 AND 9)::INT AS is_summer_monsoon_season,
    (month(datetime) NOT BETWEEN 4 AND 10)::INT AS is_winter_monsoon_season,
    (month(datetime) IN (4, 10))::INT AS is_transition_season,
    (month(datetime) IN (7, 8))::INT AS is_peak_summer,
    (month(datetime) IN (1, 2))::INT AS is_peak_winter,
    (month(datetime) BETWEEN 7 AND 9)::INT AS is_rainiest_month,
    epoch(sunset - sunrise) / 3600 AS day_length_hours,
    hour(sunrise) + minute(sunrise) / 60 AS sunrise_hour, hour(sunset) + minute(sunset) / 60 AS sunset_hour,
    (sunrise_hour + sunset_hour) / 2 AS solar_noon,
    23.45 * sin(2 * pi() * (dayofyear(datetime) - 81) / 365) AS solar_declination,
    coalesce(day_length_hours - lag(day_length_hours) OVER (PARTITION BY location_id ORDER BY datetime), 0)
        AS day_length_change
FROM days
