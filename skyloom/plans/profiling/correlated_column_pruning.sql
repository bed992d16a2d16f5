WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), measures AS (
    SELECT column_name, row_number() OVER () AS position
    FROM (DESCRIBE hourly_obs) WHERE column_type = 'DOUBLE'
), cells AS (
    SELECT location_id, datetime, column_name, x FROM hours UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        feelslike, dew, humidity, precip, precipprob, snow, snowdepth, windgust, windspeed, winddir,
        sealevelpressure, cloudcover, visibility, solarradiation, solarenergy, uvindex, severerisk
    ))
), pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.position AS position_a,
        regr_count(a.x, b.x)::BIGINT AS n_pairs,
        CASE WHEN count(DISTINCT a.x + 0 * b.x) > 1 AND count(DISTINCT b.x + 0 * a.x) > 1 THEN corr(a.x, b.x) END AS r
    FROM (FROM cells JOIN measures USING (column_name)) a
    JOIN (FROM cells JOIN measures USING (column_name)) b USING (location_id, datetime)
    WHERE a.position < b.position GROUP BY ALL
)
SELECT column_name, max(abs(r)) AS max_abs_r, coalesce(max_abs_r > 0.95, false) AS is_dropped,
    arg_min(column_a, position_a) FILTER (abs(r) > 0.95) AS partner
FROM measures LEFT JOIN pairs ON column_b = column_name
WHERE column_name <> 'temp' GROUP BY column_name
