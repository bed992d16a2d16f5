WITH scored AS (
    SELECT *, y_true - y_pred AS e FROM backtests WHERE isfinite(y_true) AND isfinite(y_pred)
), spreads AS (
    SELECT run_id, dataset, stddev_pop(e) AS sigma FROM scored GROUP BY ALL
)
SELECT run_id, dataset, count(*) AS n_samples, avg(e) AS mean_residual, stddev_samp(e) AS sample_std, sigma,
    min(e) AS min_residual, max(e) AS max_residual, count(*) FILTER (abs(e) <= sigma) AS n_within_1,
    count(*) FILTER (abs(e) > sigma AND abs(e) <= 2 * sigma) AS n_between,
    count(*) FILTER (abs(e) > 2 * sigma) AS n_beyond_2
FROM scored JOIN spreads USING (run_id, dataset) GROUP BY run_id, dataset, sigma
