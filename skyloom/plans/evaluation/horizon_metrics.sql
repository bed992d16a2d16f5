WITH scored AS (
    SELECT *, y_true - y_pred AS e FROM backtests WHERE isfinite(y_true) AND isfinite(y_pred)
)
SELECT run_id, dataset, horizon, count(*) AS n_samples, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae,
    100 * avg(abs(e / nullif(y_true + 1e-8, 0))) AS mape,
    CASE WHEN min(y_true) = max(y_true) THEN 0 ELSE 1 - avg(e * e) / var_pop(y_true) END AS r2
FROM scored GROUP BY run_id, dataset, horizon
