WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), series AS (
    SELECT location_id, list(datetime ORDER BY datetime) AS times, (count(*) - 5 * (365 + 24)) // 5 AS step,
        unnest(['expanding', 'rolling']) AS window_mode
    FROM hours GROUP BY location_id
), folds AS (
    SELECT *, step * fold AS stop, if(window_mode = 'rolling', stop - step, 0) AS start
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM series WHERE step >= 1)
)
SELECT location_id, window_mode, fold, 'ok' AS status, stop - start AS n_train, 365::BIGINT AS n_val,
    times[start + 1] AS train_first, times[stop] AS train_last,
    times[stop + 25] AS val_first, times[stop + 24 + 365] AS val_last
FROM folds
UNION ALL
SELECT location_id, window_mode, 0, 'too_short', 0, 0, NULL, NULL, NULL, NULL FROM series WHERE step < 1
