WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY datetime) - 1 AS i,
        count(*) OVER (PARTITION BY location_id) AS n
    FROM days
), split AS (
    SELECT * EXCLUDE (i, n), if(i < n * 8 // 10, 'train', 'test') AS split FROM numbered
), thresholds AS (
    SELECT location_id, quantile_cont(precip, 0.9) AS heavy FROM split WHERE split = 'train' GROUP BY ALL
)
SELECT location_id, datetime,
    coalesce(sealevelpressure - lag(sealevelpressure) OVER w, 0) AS pressure_change_1d,
    coalesce(sealevelpressure - lag(sealevelpressure, 3) OVER w, 0) AS pressure_change_3d,
    coalesce(cloudcover - lag(cloudcover) OVER w, 0) AS cloudcover_change,
    precipprob * precipcover / 10000 AS precip_risk_score,
    if(cloudcover > 0, solarradiation / nullif(101 - cloudcover, 0), solarradiation) AS solar_efficiency,
    coalesce(cloudcover < 20, false)::INT AS is_clear_sky, coalesce(cloudcover > 80, false)::INT AS is_overcast,
    coalesce(precip - heavy > 1e-9, false)::INT AS is_heavy_rain,
    lag(precip) OVER w AS precip_lag_1,
    if(count(precip) OVER week = 7, sum(precip) OVER week, NULL) AS precip_sum_7,
    if(count(humidity) OVER week = 7, avg(humidity) OVER week, NULL) AS humidity_rolling_mean_7
FROM days LEFT JOIN thresholds USING (location_id)
WINDOW w AS (PARTITION BY location_id ORDER BY datetime), week AS (w ROWS 6 PRECEDING)
