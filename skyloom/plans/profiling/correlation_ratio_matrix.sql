WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), cells AS (
    SELECT location_id, datetime, column_name, x FROM days UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        temp, tempmax, tempmin, feelslike, feelslikemax, feelslikemin, dew, humidity, precip, precipprob,
        precipcover, snow, snowdepth, windgust, windspeed, winddir, sealevelpressure, cloudcover, visibility,
        solarradiation, solarenergy, uvindex, severerisk, moonphase
    ))
), labels AS (
    SELECT location_id, datetime, category_column, category
    FROM days UNPIVOT INCLUDE NULLS (category FOR category_column IN (conditions, description, icon))
), pairs AS (
    SELECT column_name, category_column, if(category IS NULL, NULL, x) AS v, if(x IS NULL, NULL, category) AS c,
        avg(v) OVER (PARTITION BY column_name, category_column) AS overall,
        avg(v) OVER (PARTITION BY column_name, category_column, c) AS own
    FROM cells JOIN labels USING (location_id, datetime)
)
SELECT column_name AS numeric_column, category_column, count(v) AS n_pairs, count(DISTINCT c) AS n_categories,
    if(min(v) = max(v), 0, sum(pow(own - overall, 2)) / sum(pow(v - overall, 2))) AS eta_squared
FROM pairs GROUP BY ALL
