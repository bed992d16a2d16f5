WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), cells AS (
    SELECT location_id, datetime, column_name, x FROM hours UNPIVOT (x FOR column_name IN (
        temp, dew, humidity, windspeed, sealevelpressure
    ))
), norms AS (
    SELECT location_id, column_name, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75,
        avg(x) AS mean, if(min(x) = max(x), NULL, stddev_samp(x)) AS deviation
    FROM cells GROUP BY ALL
)
SELECT location_id, datetime, column_name, x AS reading, (x - mean) / deviation AS z_score,
    x < q25 - 1.5 * (q75 - q25) - 1e-9 OR x > q75 + 1.5 * (q75 - q25) + 1e-9 AS iqr_outlier,
    coalesce(abs(z_score) > 3, false) AS z_outlier
FROM cells JOIN norms USING (location_id, column_name) WHERE iqr_outlier OR z_outlier
