WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), cells AS (
    SELECT location_id, datetime, unnest(range(8)) AS measure,
        unnest([humidity, windspeed, precip, solarradiation, cloudcover, precipcover,
            epoch(sunset - sunrise) / 3600, dew]) AS x
    FROM days
), pasts AS (
    SELECT *, list_reverse(list(x) OVER (PARTITION BY location_id, measure ORDER BY datetime ROWS 89 PRECEDING))
        AS past
    FROM cells
), history AS (
    SELECT location_id, datetime,
        flatten(list([past[k + 1] FOR k IN [1, 2, 3, 7]] ORDER BY measure)) AS lags,
        flatten(list([if(list_count(past[:w]) = w, list_avg(past[:w]), NULL) FOR w IN [3, 7, 14, 60, 90]]
            ORDER BY measure)) AS roll_means,
        flatten(list([if(list_count(past[:w]) = w, list_stddev_samp(past[:w]), NULL) FOR w IN [3, 7, 14, 60, 90]]
            ORDER BY measure)) AS roll_stds
    FROM pasts GROUP BY ALL
), marked AS (
    SELECT *, fetched_at > (SELECT max(fetched_at) - INTERVAL 15 DAY FROM daily_obs) AS is_new FROM days
)
SELECT location_id, datetime, is_new, epoch(sunset - sunrise) / 3600 AS daylength_hours, lags, roll_means, roll_stds
FROM marked JOIN history USING (location_id, datetime)
QUALIFY bool_or(is_new) OVER (PARTITION BY location_id ORDER BY datetime ROWS 89 PRECEDING)
