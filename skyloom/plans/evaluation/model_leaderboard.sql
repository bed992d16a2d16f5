WITH scored AS (
    SELECT *, y_true - y_pred AS e FROM backtests WHERE isfinite(y_true) AND isfinite(y_pred)
), scores AS (
    SELECT run_id, dataset, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
        CASE WHEN min(y_true) = max(y_true) THEN 0 ELSE 1 - avg(e * e) / var_pop(y_true) END AS r2
    FROM scored GROUP BY ALL
), train AS (
    SELECT * FROM scores WHERE dataset = 'train'
), test AS (
    SELECT * FROM scores WHERE dataset = 'test'
)
SELECT run_id, location_id, model, train.rmse AS train_rmse, test.rmse AS test_rmse,
    train.mae AS train_mae, test.mae AS test_mae, train.r2 AS train_r2, test.r2 AS test_r2, train_seconds,
    row_number() OVER (PARTITION BY location_id ORDER BY round(test.rmse, 9), run_id)::INT AS place,
    row_number() OVER (PARTITION BY location_id ORDER BY round(test.r2, 9) DESC, run_id)::INT AS r2_place,
    place = 1 AS is_best
FROM model_runs JOIN test USING (run_id) LEFT JOIN train USING (run_id)
