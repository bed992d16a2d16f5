WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), cells AS (
    SELECT location_id, datetime, column_name, x FROM days UNPIVOT (x FOR column_name IN (
        conditions, description, icon, stations
    ))
)
SELECT column_name, x AS category, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, x) AS place
FROM cells GROUP BY column_name, x
