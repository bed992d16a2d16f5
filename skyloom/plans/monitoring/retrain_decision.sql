WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), scored AS (
    SELECT f.location_id, f.horizon, h.datetime AS target_time, h.temp AS y_true, h.temp - f.temp_pred AS e
    FROM (SELECT DISTINCT * FROM issued_forecasts) f
    JOIN hours h ON h.location_id = f.location_id AND h.datetime = f.base_time + to_hours(f.horizon)
    WHERE isfinite(f.temp_pred) AND h.temp IS NOT NULL
), spans AS (
    SELECT location_id, min(datetime) AS first_time, max(datetime) AS last_time FROM hours GROUP BY ALL
), cells AS (
    SELECT location_id, temp AS x, datetime > last_time - INTERVAL 168 HOUR AS is_current
    FROM hours JOIN spans USING (location_id) WHERE temp IS NOT NULL
), edges AS (
    SELECT location_id, list_sort(list(x)) AS sorted,
        [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM cells WHERE NOT is_current GROUP BY location_id
), bins AS (
    SELECT location_id, len([edge FOR edge IN edges IF edge < x]) AS bin,
        count(*) FILTER (NOT is_current) AS r, count(*) FILTER (is_current) AS c
    FROM cells JOIN (SELECT * EXCLUDE (sorted) FROM edges) USING (location_id) GROUP BY ALL
), shares AS (
    SELECT *, greatest(r / sum(r) OVER w, 0.0001) AS p, greatest(c / sum(c) OVER w, 0.0001) AS q
    FROM bins WINDOW w AS (PARTITION BY location_id)
), stability AS (
    SELECT location_id, sum(r)::BIGINT AS n_reference, sum(c)::BIGINT AS n_current,
        sum((q - p) * ln(q / p)) AS psi
    FROM shares GROUP BY ALL HAVING sum(c) > 0
), ranges AS (
    SELECT location_id, min(x) < min(x) FILTER (NOT is_current) OR max(x) > max(x) FILTER (NOT is_current) AS is_broken
    FROM cells GROUP BY ALL
), weeks AS (
    SELECT location_id, floor(epoch(last_time - target_time) / 3600 / 168) AS weeks_back, avg(abs(e)) AS mae,
        if(min(y_true) = max(y_true), NULL, 1 - avg(e * e) / var_pop(y_true)) AS r2
    FROM scored JOIN spans USING (location_id) GROUP BY ALL
), runs AS (
    SELECT location_id, max(started_at) AS last_run FROM model_runs GROUP BY ALL
)
SELECT location_id, last_time, coalesce(recent.mae > 1.4 * earlier.mae, false) AS mae_trigger,
    coalesce(recent.r2 < 0.9, false) AS r2_trigger, coalesce(is_broken, false) AS range_trigger,
    coalesce(psi > 0.2, false) AS psi_trigger,
    coalesce(last_run < date_trunc('month', last_time), true) AS schedule_due,
    mae_trigger OR r2_trigger OR range_trigger OR psi_trigger OR schedule_due AS retrain,
    greatest(last_time - INTERVAL 5 YEAR, first_time) AS window_start
FROM spans
LEFT JOIN (FROM weeks WHERE weeks_back = 0) recent USING (location_id)
LEFT JOIN (FROM weeks WHERE weeks_back = 1) earlier USING (location_id)
LEFT JOIN ranges USING (location_id) LEFT JOIN stability USING (location_id) LEFT JOIN runs USING (location_id)
