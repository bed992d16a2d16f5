WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY datetime) - 1 AS i,
        count(*) OVER (PARTITION BY location_id) AS n
    FROM days
), split AS (
    SELECT * EXCLUDE (i, n), if(i < n * 8 // 10, 'train', 'test') AS split FROM numbered
), low AS (
    SELECT min(COLUMNS(*)) FROM split WHERE split = 'train'
), high AS (
    SELECT max(COLUMNS(*)) FROM split WHERE split = 'train'
), labels AS (
    SELECT list(DISTINCT conditions ORDER BY conditions NULLS LAST) AS categories FROM split WHERE split = 'train'
)
SELECT s.location_id, s.datetime, s.split,
    ln(1 + if(s.precip > -1, s.precip, NULL)) AS precip_scale__precip,
    ln(1 + if(s.solarradiation > -1, s.solarradiation, NULL)) / ln(1 + high.solarradiation)
        AS solar_scale__solarradiation,
    (s.windspeed - low.windspeed) / if(high.windspeed = low.windspeed, 1, high.windspeed - low.windspeed)
        AS scale_num__windspeed,
    (s.precipprob - low.precipprob) / if(high.precipprob = low.precipprob, 1, high.precipprob - low.precipprob)
        AS minmax_num__precipprob,
    (s.cloudcover - low.cloudcover) / if(high.cloudcover = low.cloudcover, 1, high.cloudcover - low.cloudcover)
        AS minmax_num__cloudcover,
    (s.precipcover - low.precipcover) / if(high.precipcover = low.precipcover, 1, high.precipcover - low.precipcover)
        AS minmax_num__precipcover,
    s.humidity / 100 AS humidity_scale__humidity,
    [(c IS NOT DISTINCT FROM s.conditions)::INT FOR c IN categories] AS conditions_onehot,
    s.temp, s.sunrise, s.sunset, s.winddir
FROM split s, low, high, labels
