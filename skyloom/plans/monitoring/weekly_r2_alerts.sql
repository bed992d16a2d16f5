WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), scored AS (
    SELECT f.location_id, f.horizon, h.datetime AS target_time, h.temp AS y_true, h.temp - f.temp_pred AS e
    FROM (SELECT DISTINCT * FROM issued_forecasts) f
    JOIN hours h ON h.location_id = f.location_id AND h.datetime = f.base_time + to_hours(f.horizon)
    WHERE isfinite(f.temp_pred) AND h.temp IS NOT NULL
)
SELECT location_id, date_trunc('week', target_time)::DATE AS week_start, count(*) AS n_scored,
    avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    if(min(y_true) = max(y_true), NULL, 1 - avg(e * e) / var_pop(y_true)) AS r2, coalesce(r2 < 0.9, false) AS is_alert
FROM scored GROUP BY location_id, week_start
