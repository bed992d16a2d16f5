WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), labelled AS (
    SELECT conditions, icon FROM hours WHERE conditions IS NOT NULL AND icon IS NOT NULL
)
SELECT conditions, icon, coalesce(n, 0) AS n_rows, conditions_total, icon_total,
    conditions_total * icon_total / (SELECT count(*) FROM labelled) AS expected
FROM (SELECT conditions, count(*) AS conditions_total FROM labelled GROUP BY ALL)
JOIN (SELECT icon, count(*) AS icon_total FROM labelled GROUP BY ALL) ON true
LEFT JOIN (SELECT conditions, icon, count(*) AS n FROM labelled GROUP BY ALL) USING (conditions, icon)
