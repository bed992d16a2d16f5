WITH placed AS (
    SELECT *, dense_rank() OVER (w ORDER BY feature_time) AS head, dense_rank() OVER (w ORDER BY feature_time DESC) AS tail
    FROM backtests WHERE dataset = 'test' WINDOW w AS (PARTITION BY run_id, horizon)
)
SELECT run_id, horizon, series_end, place::INT AS place, feature_time,
    coalesce(target_time, feature_time) AS target_time,
    if(isfinite(y_true), y_true, NULL) AS y_true, if(isfinite(y_pred), y_pred, NULL) AS y_pred
FROM placed UNPIVOT (place FOR series_end IN (head, tail)) WHERE place <= 10
