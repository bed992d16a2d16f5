WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY datetime) - 1 AS i,
        count(*) OVER (PARTITION BY location_id) AS n
    FROM days
)
SELECT a.location_id, a.datetime AS feature_time, (b.i - a.i)::INT AS horizon, a.temp,
    b.datetime AS target_time, b.temp AS target
FROM numbered a JOIN numbered b ON b.location_id = a.location_id AND b.i BETWEEN a.i + 1 AND a.i + 5
QUALIFY count(b.temp) OVER (PARTITION BY a.location_id, a.i) = 5
