WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), scored AS (
    SELECT a.location_id, horizon, b.temp AS y_true, b.temp - a.temp AS e
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS horizon FROM hours) a
    JOIN hours b ON b.location_id = a.location_id AND b.datetime = a.datetime + to_hours(horizon)
    WHERE e IS NOT NULL
)
SELECT location_id, horizon, count(*) AS n_pairs, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae,
    avg(e) AS bias, CASE WHEN min(y_true) = max(y_true) THEN 0 ELSE 1 - avg(e * e) / var_pop(y_true) END AS r2
FROM scored GROUP BY location_id, horizon
