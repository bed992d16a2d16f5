WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
)
SELECT h.location_id, h.datetime, h.humidity * 6.112 * exp(17.67 * h.temp / (h.temp + 243.5)) / 100 AS vapor_pressure,
    h.temp + 0.5555 * (vapor_pressure - 10) AS heat_index,
    CASE WHEN hour(h.datetime) BETWEEN 5 AND 13 THEN 'morning'
        WHEN hour(h.datetime) BETWEEN 14 AND 18 THEN 'afternoon' ELSE 'night' END AS day_part,
    CASE WHEN sunset > sunrise THEN epoch(h.datetime - sunrise) / epoch(sunset - sunrise) END AS sun_position
FROM hours h LEFT JOIN days d ON d.location_id = h.location_id AND d.datetime = h.datetime::DATE
