WITH days AS (
    SELECT location_id, datetime, tempmax, tempmin, max(datetime) OVER (PARTITION BY location_id) AS last_day
    FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), extremes AS (
    SELECT location_id, datetime, last_day, 'heat' AS kind, tempmax AS value, -tempmax AS mildness
    FROM days WHERE tempmax >= 40
    UNION ALL
    SELECT location_id, datetime, last_day, 'cold', tempmin, tempmin FROM days WHERE tempmin <= 5.4
), numbered AS (
    SELECT *, datetime - CAST(row_number() OVER (PARTITION BY location_id, kind ORDER BY datetime) AS INTEGER) AS event
    FROM extremes
)
SELECT
    location_id,
    kind,
    min(datetime) AS start_date,
    max(datetime) AS end_date,
    CAST(count(*) AS INTEGER) AS n_days,
    first(value ORDER BY mildness, datetime) AS peak_value,
    first(datetime ORDER BY mildness, datetime) AS peak_date,
    last_day - max(datetime) < 7 AS is_alert
FROM numbered
GROUP BY location_id, kind, last_day, event
