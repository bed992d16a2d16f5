WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), timed AS (
    SELECT h.*, d.sunrise IS NOT NULL AND d.sunset IS NOT NULL
        AND (h.datetime < d.sunrise OR h.datetime > d.sunset) AS is_night,
        row_number() OVER (PARTITION BY h.location_id ORDER BY h.datetime) AS i
    FROM hours h LEFT JOIN days d ON d.location_id = h.location_id AND d.datetime = h.datetime::DATE
), cells AS (
    SELECT location_id, datetime, is_night, i, column_name, coalesce(x, if(is_night OR cloudcover >= 90, 0, NULL)) AS v
    FROM timed UNPIVOT INCLUDE NULLS (x FOR column_name IN (solarradiation, solarenergy, uvindex))
), ends AS (
    SELECT *,
        last_value(if(v IS NULL, NULL, {v: v, i: i}) IGNORE NULLS) OVER (w ORDER BY i) AS a,
        last_value(if(v IS NULL, NULL, {v: v, i: i}) IGNORE NULLS) OVER (w ORDER BY i DESC) AS b
    FROM cells WINDOW w AS (PARTITION BY location_id, column_name)
), bridged AS (
    SELECT *, coalesce(v, a.v + (b.v - a.v) * (i - a.i) / (b.i - a.i), a.v, 0) AS filled FROM ends
)
SELECT location_id, datetime, is_night,
    max(filled) FILTER (column_name = 'solarradiation') AS solarradiation,
    max(filled) FILTER (column_name = 'solarenergy') AS solarenergy,
    max(filled) FILTER (column_name = 'uvindex') AS uvindex
FROM bridged GROUP BY ALL
