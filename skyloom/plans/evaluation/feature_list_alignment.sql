WITH runs AS (
    SELECT *, list_sort(list_distinct(coalesce(feature_columns, []))) AS own FROM model_runs
), compared AS (
    SELECT run_id, own, first_value(run_id) OVER w AS current_run_id, first_value(own) OVER w AS latest
    FROM runs WINDOW w AS (PARTITION BY location_id ORDER BY started_at DESC, run_id DESC)
)
SELECT run_id, current_run_id, [c FOR c IN own IF NOT list_contains(latest, c)] AS missing_columns,
    [c FOR c IN latest IF NOT list_contains(own, c)] AS extra_columns, list_has_all(latest, own) AS can_score
FROM compared
