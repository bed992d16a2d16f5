WITH scored AS (
    SELECT *, y_true - y_pred AS e FROM backtests WHERE isfinite(y_true) AND isfinite(y_pred)
), scores AS (
    SELECT run_id, dataset, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
        CASE WHEN min(y_true) = max(y_true) THEN 0 ELSE 1 - avg(e * e) / var_pop(y_true) END AS r2,
        100 * avg(abs(e / nullif(y_true, 0))) AS mape
    FROM scored GROUP BY ALL
), train AS (
    SELECT * FROM scores WHERE dataset = 'train'
), test AS (
    SELECT * FROM scores WHERE dataset = 'test'
), pairs AS (
    SELECT run_id, unnest(['RMSE', 'MAE', 'R2', 'MAPE']) AS metric,
        unnest([train.rmse, train.mae, train.r2, train.mape]) AS train_value,
        unnest([test.rmse, test.mae, test.r2, test.mape]) AS test_value
    FROM train JOIN test USING (run_id)
), differences AS (
    SELECT *, if(metric = 'R2', train_value - test_value, test_value - train_value) AS difference,
        if(train_value = 0, 0, 100 * difference / train_value) AS difference_pct
    FROM pairs
), grades AS (
    SELECT run_id, max(difference_pct) FILTER (metric = 'R2') AS fall,
        max(difference_pct) FILTER (metric = 'RMSE') AS rise
    FROM differences GROUP BY run_id
)
SELECT differences.*,
    CASE WHEN fall > 10 OR rise > 20 THEN 'severe' WHEN fall > 5 OR rise > 10 THEN 'moderate' ELSE 'good' END AS status
FROM differences JOIN grades USING (run_id)
