WITH scored AS (
    SELECT *, y_true - y_pred AS e FROM backtests WHERE isfinite(y_true) AND isfinite(y_pred)
), scores AS (
    SELECT run_id, horizon, dataset, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
        CASE WHEN min(y_true) = max(y_true) THEN 0 ELSE 1 - avg(e * e) / var_pop(y_true) END AS r2,
        100 * avg(abs(e) / greatest(abs(y_true), 1e-10)) AS mape
    FROM scored GROUP BY ALL
), train AS (
    SELECT * FROM scores WHERE dataset = 'train'
), test AS (
    SELECT * FROM scores WHERE dataset = 'test'
)
SELECT run_id, horizon, train.rmse AS train_rmse, test.rmse AS test_rmse,
    train.mae AS train_mae, test.mae AS test_mae, train.r2 AS train_r2, test.r2 AS test_r2,
    test.mape AS test_mape,
    if(train.r2 = 0, 0, abs(100 * (train.r2 - test.r2) / train.r2)) AS r2_drop_pct,
    if(train.rmse = 0, 0, 100 * (test.rmse - train.rmse) / train.rmse) AS rmse_increase_pct,
    CASE WHEN r2_drop_pct > 10 OR rmse_increase_pct > 20 THEN 'SEVERE_OVERFITTING'
        WHEN r2_drop_pct > 5 OR rmse_increase_pct > 10 THEN 'MODERATE_OVERFITTING'
        WHEN r2_drop_pct > 2 OR rmse_increase_pct > 5 THEN 'SLIGHT_OVERFITTING'
        ELSE 'GOOD_GENERALIZATION' END AS status,
    status IN ('SLIGHT_OVERFITTING', 'GOOD_GENERALIZATION') AS production_ready,
    CASE status
        WHEN 'SEVERE_OVERFITTING'
        THEN 'Do not deploy. Use shallower trees or fewer features, or train on a longer history.'
        WHEN 'MODERATE_OVERFITTING'
        THEN 'Hold back. Search the settings again on time folds, and check the features for leaks.'
        WHEN 'SLIGHT_OVERFITTING' THEN 'Deploy, and watch its errors on new data.'
        ELSE 'Deploy. It does as well on unseen data as on its training data.'
    END AS recommendation
FROM train JOIN test USING (run_id, horizon)
