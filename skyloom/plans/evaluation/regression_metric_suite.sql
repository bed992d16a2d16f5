WITH scored AS (
    SELECT *, y_true - y_pred AS e FROM backtests WHERE isfinite(y_true) AND isfinite(y_pred)
), sizes AS (
    SELECT model, dataset, horizon, count(*) AS n_rows FROM backtests GROUP BY ALL
)
SELECT model, dataset, horizon, count(*) AS n_samples, n_rows - count(*) AS n_rejected,
    avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae, max(abs(e)) AS max_error,
    median(abs(e)) AS median_abs_error, avg(e) AS mean_residual, stddev_pop(e) AS std_residual,
    if(min(y_true) = max(y_true), (mse = 0)::INT, 1 - mse / var_pop(y_true)) AS r2,
    if(min(y_true) = max(y_true), (min(e) = max(e))::INT, 1 - var_pop(e) / var_pop(y_true)) AS explained_variance,
    100 * avg(abs(e) / greatest(abs(y_true), 1e-10)) AS mape,
    100 * avg(abs(e / nullif(y_true, 0))) AS mape_plain, 100 * avg(e / nullif(y_true, 0)) AS mean_pct_error,
    if(min(y_true) = max(y_true) OR min(y_pred) = max(y_pred), NULL, corr(y_true, y_pred)) AS correlation
FROM scored JOIN sizes USING (model, dataset, horizon) GROUP BY model, dataset, horizon, n_rows
