WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), grid AS (
    SELECT location_id, unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS datetime
    FROM hours GROUP BY location_id
), cells AS (
    SELECT location_id, datetime, fetched_at IS NULL AS is_inserted, column_name, x
    FROM (FROM grid LEFT JOIN hours USING (location_id, datetime))
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (temp, humidity, sealevelpressure))
), bridged_ends AS (
    SELECT *,
        last_value(if(x IS NULL, NULL, {v: x, t: epoch(datetime), i: i}) IGNORE NULLS)
            OVER (PARTITION BY location_id, column_name ORDER BY datetime) AS a,
        last_value(if(x IS NULL, NULL, {v: x, t: epoch(datetime)}) IGNORE NULLS)
            OVER (PARTITION BY location_id, column_name ORDER BY datetime DESC) AS b
    FROM (SELECT *, row_number() OVER (PARTITION BY location_id, column_name ORDER BY datetime) AS i FROM cells)
), bridged AS (
    SELECT * EXCLUDE (a, b, i),
        CASE WHEN x IS NOT NULL THEN x
            WHEN i - a.i <= 6 THEN coalesce(a.v + (b.v - a.v) * (epoch(datetime) - a.t) / (b.t - a.t), a.v)
        END AS filled
    FROM bridged_ends
)
SELECT location_id, datetime, is_inserted,
    max(filled) FILTER (column_name = 'temp') AS temp,
    max(filled) FILTER (column_name = 'humidity') AS humidity,
    max(filled) FILTER (column_name = 'sealevelpressure') AS sealevelpressure,
    (count(filled) - count(x))::INT AS n_filled
FROM bridged GROUP BY ALL
