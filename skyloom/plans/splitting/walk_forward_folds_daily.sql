WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY datetime) - 1 AS i,
        count(*) OVER (PARTITION BY location_id) AS n
    FROM days
), modes AS (
    SELECT location_id, datetime, i, n, (n - 365) // 5 AS step, unnest(['expanding', 'rolling']) AS window_mode
    FROM numbered WHERE step >= 1
), folds AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM modes
)
SELECT location_id, window_mode, fold, datetime,
    CASE WHEN i < step * fold AND (window_mode = 'expanding' OR i >= step * (fold - 2)) THEN 'train'
        WHEN i - step * fold - 91 BETWEEN 0 AND 364 THEN 'val' END AS fold_role
FROM folds WHERE step * fold + 91 + 365 <= n AND fold_role IS NOT NULL
