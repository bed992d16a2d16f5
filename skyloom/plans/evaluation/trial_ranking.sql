WITH fits AS (
    SELECT DISTINCT * FROM trial_scores
), horizon_scores AS (
    SELECT run_id, trial, avg(rmse) AS rmse FROM fits GROUP BY run_id, trial, horizon
), trials AS (
    SELECT run_id, trial, count(rmse) AS n_scores, avg(r2) AS r2, first(params ORDER BY step) AS params,
        n_scores = (SELECT count(DISTINCT step) FROM fits WHERE run_id = f.run_id) AS is_complete,
        (SELECT avg(rmse) FROM horizon_scores WHERE run_id = f.run_id AND trial = f.trial) AS mean_rmse
    FROM fits f GROUP BY run_id, trial
)
SELECT run_id, trial, n_scores, is_complete, if(is_complete, mean_rmse, NULL) AS score,
    if(is_complete, r2, NULL) AS mean_r2,
    if(is_complete, row_number() OVER (PARTITION BY run_id, is_complete ORDER BY round(mean_rmse, 9), trial), NULL)::INT
        AS place,
    coalesce(place = 1, false) AS is_best, params.learning_rate, params.max_depth
FROM trials
