WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY datetime) - 1 AS i,
        count(*) OVER (PARTITION BY location_id) AS n
    FROM days
), split AS (
    SELECT * EXCLUDE (i, n), if(i < n * 8 // 10, 'train', 'test') AS split FROM numbered
), cells AS (
    SELECT location_id, split, datetime, unnest(range(8)) AS measure,
        unnest([humidity, windspeed, precip, solarradiation, cloudcover, precipcover,
            epoch(sunset - sunrise) / 3600, dew]) AS x
    FROM split
), pasts AS (
    SELECT *, list_reverse(list(x) OVER (PARTITION BY location_id, split, measure ORDER BY datetime ROWS 89 PRECEDING))
        AS past
    FROM cells
), history AS (
    SELECT location_id, split, datetime,
        flatten(list([past[k + 1] FOR k IN [1, 2, 3, 7]] ORDER BY measure)) AS lags,
        flatten(list([if(list_count(past[:w]) = w, list_avg(past[:w]), NULL) FOR w IN [3, 7, 14, 60, 90]]
            ORDER BY measure)) AS roll_means,
        flatten(list([if(list_count(past[:w]) = w, list_stddev_samp(past[:w]), NULL) FOR w IN [3, 7, 14, 60, 90]]
            ORDER BY measure)) AS roll_stds
    FROM pasts GROUP BY ALL
)
SELECT location_id, datetime, split, temp, sealevelpressure, humidity, windspeed, precip, solarradiation,
    cloudcover, precipcover, epoch(sunset - sunrise) / 3600 AS daylength_hours, dew, lags, roll_means, roll_stds,
    lead(temp, 1) OVER w AS temp_h1, lead(datetime, 1) OVER w AS datetime_h1,
    lead(temp, 2) OVER w AS temp_h2, lead(datetime, 2) OVER w AS datetime_h2,
    lead(temp, 3) OVER w AS temp_h3, lead(datetime, 3) OVER w AS datetime_h3,
    lead(temp, 4) OVER w AS temp_h4, lead(datetime, 4) OVER w AS datetime_h4,
    lead(temp, 5) OVER w AS temp_h5, lead(datetime, 5) OVER w AS datetime_h5
FROM split JOIN history USING (location_id, split, datetime)
WHERE temp IS NOT NULL AND sealevelpressure IS NOT NULL AND list_count(lags || roll_means || roll_stds) = 112
WINDOW w AS (PARTITION BY location_id, split ORDER BY datetime)
QUALIFY temp_h5 IS NOT NULL
