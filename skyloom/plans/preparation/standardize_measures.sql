WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY datetime) - 1 AS i,
        count(*) OVER (PARTITION BY location_id) AS n
    FROM hours
), split AS (
    SELECT * EXCLUDE (i, n), if(i < n * 8 // 10, 'train', 'test') AS split FROM numbered
), cells AS (
    SELECT location_id, datetime, split, column_name, x FROM split UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        temp, windspeed, sealevelpressure, humidity, cloudcover, precipprob
    ))
), statistics AS (
    SELECT location_id, column_name, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS low, max(x) AS high
    FROM cells WHERE split = 'train' GROUP BY ALL
), scaled AS (
    SELECT *, (x - mean) / if(low = high, 1, deviation) AS z, (x - low) / if(low = high, 1, high - low) AS unit
    FROM cells LEFT JOIN statistics USING (location_id, column_name)
)
SELECT location_id, datetime, split,
    max(z) FILTER (column_name = 'temp') AS temp_z,
    max(z) FILTER (column_name = 'windspeed') AS windspeed_z,
    max(z) FILTER (column_name = 'sealevelpressure') AS sealevelpressure_z,
    max(unit) FILTER (column_name = 'humidity') AS humidity_unit,
    max(unit) FILTER (column_name = 'cloudcover') AS cloudcover_unit,
    max(unit) FILTER (column_name = 'precipprob') AS precipprob_unit
FROM scaled GROUP BY ALL
