WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), scored AS (
    SELECT f.location_id, f.horizon, h.datetime AS target_time, h.temp AS y_true, h.temp - f.temp_pred AS e
    FROM (SELECT DISTINCT * FROM issued_forecasts) f
    JOIN hours h ON h.location_id = f.location_id AND h.datetime = f.base_time + to_hours(f.horizon)
    WHERE isfinite(f.temp_pred) AND h.temp IS NOT NULL
), aged AS (
    SELECT location_id, target_date, target_date - target_time::DATE AS age, abs(e) AS error
    FROM (SELECT DISTINCT location_id, target_time::DATE AS target_date FROM scored) JOIN scored USING (location_id)
    WHERE age BETWEEN 0 AND 13
)
SELECT location_id, target_date, count(*) FILTER (age < 7) AS n_recent, avg(error) FILTER (age < 7) AS mae_recent,
    count(*) FILTER (age >= 7) AS n_before, avg(error) FILTER (age >= 7) AS mae_before,
    100 * (mae_recent / nullif(mae_before, 0) - 1) AS growth_pct, coalesce(growth_pct > 40, false) AS is_alert
FROM aged GROUP BY location_id, target_date
