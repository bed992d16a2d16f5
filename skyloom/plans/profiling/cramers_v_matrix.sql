WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), labels AS (
    SELECT location_id, datetime, unnest(range(4)) AS position,
        unnest(['conditions', 'description', 'icon', 'stations']) AS label,
        unnest([conditions, description, icon, stations]) AS x
    FROM days
), pairs AS (
    SELECT {location_id: location_id, column_a: a.label, column_b: b.label} AS t, a.x AS a, b.x AS b
    FROM labels a JOIN labels b USING (location_id, datetime) WHERE a.position < b.position
), cells AS (
    SELECT t, a, b, count(*) AS observed FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
), tables AS (
    SELECT t, n, r, k, coalesce(observed, 0) AS o, n_a * n_b / n AS e
    FROM (SELECT t, sum(observed) AS n, count(DISTINCT a) AS r, count(DISTINCT b) AS k FROM cells GROUP BY t)
    JOIN (SELECT t, a, sum(observed) AS n_a FROM cells GROUP BY ALL) USING (t)
    JOIN (SELECT t, b, sum(observed) AS n_b FROM cells GROUP BY ALL) USING (t)
    LEFT JOIN cells USING (t, a, b)
), statistics AS (
    SELECT t, n, least(r, k) AS smaller,
        if(smaller = 1, 0, sum(pow(greatest(abs(o - e) - if(r = 2 AND k = 2, 0.5, 0), 0), 2) / e)) AS chi2
    FROM tables GROUP BY t, n, r, k
)
SELECT t.location_id, t.column_a, t.column_b, coalesce(n, 0)::BIGINT AS n_pairs, chi2,
    if(smaller = 1, 0, sqrt(chi2 / (n * (smaller - 1)))) AS cramers_v
FROM (SELECT DISTINCT t FROM pairs) LEFT JOIN statistics USING (t)
