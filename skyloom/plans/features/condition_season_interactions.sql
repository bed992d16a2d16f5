WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), labelled AS (
    SELECT *, 2 * pi() * dayofyear(datetime) / 365.25 AS angle FROM days WHERE conditions IS NOT NULL
)
SELECT location_id, datetime, unnest(['month', 'doy_sin', 'doy_cos']) AS term,
    conditions || '|' || unnest(['month=' || month(datetime), 'doy_sin', 'doy_cos']) AS feature_name,
    unnest([1, sin(angle), cos(angle)]) AS feature_value
FROM labelled
