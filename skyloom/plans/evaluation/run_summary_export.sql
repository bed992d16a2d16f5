WITH fits AS (
    SELECT DISTINCT * FROM trial_scores
), horizon_scores AS (
    SELECT run_id, trial, avg(rmse) AS rmse FROM fits GROUP BY run_id, trial, horizon
), trials AS (
    SELECT run_id, trial, count(rmse) AS n_scores, avg(r2) AS r2, first(params ORDER BY step) AS params,
        n_scores = (SELECT count(DISTINCT step) FROM fits WHERE run_id = f.run_id) AS is_complete,
        (SELECT avg(rmse) FROM horizon_scores WHERE run_id = f.run_id AND trial = f.trial) AS mean_rmse
    FROM fits f GROUP BY run_id, trial
), searches AS (
    SELECT run_id, count(*) AS n,
        first(trial ORDER BY round(mean_rmse, 9), trial) FILTER (is_complete) AS best_trial,
        first(mean_rmse ORDER BY round(mean_rmse, 9), trial) FILTER (is_complete) AS best_score
    FROM trials GROUP BY run_id
), scored AS (
    SELECT *, y_true - y_pred AS e FROM backtests WHERE isfinite(y_true) AND isfinite(y_pred)
), errors AS (
    SELECT run_id, list(DISTINCT horizon ORDER BY horizon) AS scored_horizons,
        avg(rmse) FILTER (dataset = 'train') AS train_rmse, avg(rmse) FILTER (dataset = 'test') AS test_rmse
    FROM (SELECT run_id, dataset, horizon, sqrt(avg(e * e)) AS rmse FROM scored GROUP BY ALL) GROUP BY run_id
)
SELECT run_id, model, coalesce(len(feature_columns), 0)::INT AS n_features, coalesce(n, 0) AS n_trials,
    best_trial, best_score, coalesce(scored_horizons, []) AS horizons, train_rmse, test_rmse
FROM model_runs LEFT JOIN searches USING (run_id) LEFT JOIN errors USING (run_id)
