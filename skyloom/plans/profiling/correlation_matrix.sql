WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), measures AS (
    SELECT column_name, row_number() OVER () AS position
    FROM (DESCRIBE daily_obs) WHERE column_type = 'DOUBLE'
), cells AS (
    SELECT location_id, datetime, column_name, x FROM days UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        temp, tempmax, tempmin, feelslike, feelslikemax, feelslikemin, dew, humidity, precip, precipprob,
        precipcover, snow, snowdepth, windgust, windspeed, winddir, sealevelpressure, cloudcover, visibility,
        solarradiation, solarenergy, uvindex, severerisk, moonphase
    ))
), pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.position AS position_a,
        regr_count(a.x, b.x)::BIGINT AS n_pairs,
        CASE WHEN count(DISTINCT a.x + 0 * b.x) > 1 AND count(DISTINCT b.x + 0 * a.x) > 1 THEN corr(a.x, b.x) END AS r
    FROM (FROM cells JOIN measures USING (column_name)) a
    JOIN (FROM cells JOIN measures USING (column_name)) b USING (location_id, datetime)
    WHERE a.position < b.position GROUP BY ALL
)
SELECT column_a, column_b, n_pairs, r, coalesce(abs(r) > 0.9, false) AS is_collinear FROM pairs
