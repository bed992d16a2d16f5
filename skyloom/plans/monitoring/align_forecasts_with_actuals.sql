WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
)
SELECT forecast_id, f.location_id, horizon, base_time AS feature_time, base_time + to_hours(horizon) AS target_time,
    temp AS y_true, if(isfinite(temp_pred), temp_pred, NULL) AS y_pred, y_true - y_pred AS residual,
    CASE WHEN y_pred IS NULL THEN 'bad_forecast' WHEN y_true IS NULL THEN 'no_actual' ELSE 'scored' END AS status
FROM (SELECT DISTINCT * FROM issued_forecasts) f
LEFT JOIN hours h ON h.location_id = f.location_id AND h.datetime = base_time + to_hours(horizon)
