WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), winds AS (
    SELECT *, (winddir % 360 + 360) % 360 AS angle, month(datetime) BETWEEN 5 AND 9 AS is_summer,
        month(datetime) NOT BETWEEN 4 AND 10 AS is_winter,
        abs(winddir - CASE WHEN is_summer THEN 225 WHEN winddir <= 180 THEN 45 ELSE 405 END) AS deviation
    FROM days
)
SELECT location_id, datetime, windspeed * sin(radians(winddir)) AS wind_u, windspeed * cos(radians(winddir)) AS wind_v,
    sqrt(wind_u * wind_u + wind_v * wind_v) AS wind_magnitude,
    CASE WHEN angle IS NULL THEN 'Unknown' WHEN angle BETWEEN 20 AND 80 THEN 'NE'
        WHEN angle BETWEEN 200 AND 260 THEN 'SW' ELSE 'Other' END AS monsoon_zone,
    coalesce(winddir BETWEEN 0 AND 90, false)::INT AS is_northeast_wind,
    coalesce(winddir BETWEEN 180 AND 270, false)::INT AS is_southwest_wind,
    if(is_summer OR is_winter, greatest(0, coalesce(1 - deviation / 180, 0)), 0.5) AS monsoon_alignment,
    windspeed * monsoon_alignment * is_summer::INT AS summer_monsoon_intensity,
    windspeed * monsoon_alignment * is_winter::INT AS winter_monsoon_intensity
FROM winds
