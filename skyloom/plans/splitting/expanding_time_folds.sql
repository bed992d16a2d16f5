WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), series AS (
    SELECT location_id, list(datetime ORDER BY datetime) AS times, count(*) AS n FROM hours GROUP BY location_id
), schemes AS (
    SELECT *, 'even' AS scheme, 5 AS k, n // 6 AS t, 0 AS g FROM series
    UNION ALL
    SELECT *, 'yearly', 6, 8760, 720 FROM series
), folds AS (
    SELECT *, n - (k - fold + 1) * t AS start
    FROM (SELECT *, unnest(range(1, k + 1))::INT AS fold FROM schemes WHERE t >= 1 AND n - k * t - g > 0)
)
SELECT location_id, scheme, fold, start - g AS n_train, t AS n_test, times[1] AS train_first,
    times[start - g] AS train_last, times[start + 1] AS test_first, times[start + t] AS test_last
FROM folds
