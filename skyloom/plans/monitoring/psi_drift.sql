WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), marked AS (
    SELECT *, datetime > max(datetime) OVER (PARTITION BY location_id) - INTERVAL 168 HOUR AS is_current FROM hours
), cells AS (
    SELECT location_id, is_current, feature_name, x
    FROM marked UNPIVOT (x FOR feature_name IN (temp, dew, humidity, windspeed, sealevelpressure, precip))
), edges AS (
    SELECT location_id, feature_name, list_sort(list(x)) AS sorted,
        [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM cells WHERE NOT is_current GROUP BY location_id, feature_name
), bins AS (
    SELECT location_id, feature_name, len([edge FOR edge IN edges IF edge < x]) AS bin,
        count(*) FILTER (NOT is_current) AS r, count(*) FILTER (is_current) AS c
    FROM cells JOIN (SELECT * EXCLUDE (sorted) FROM edges) USING (location_id, feature_name) GROUP BY ALL
), shares AS (
    SELECT *, greatest(r / sum(r) OVER w, 0.0001) AS p, greatest(c / sum(c) OVER w, 0.0001) AS q
    FROM bins WINDOW w AS (PARTITION BY location_id, feature_name)
), stability AS (
    SELECT location_id, feature_name, sum(r)::BIGINT AS n_reference, sum(c)::BIGINT AS n_current,
        sum((q - p) * ln(q / p)) AS psi
    FROM shares GROUP BY ALL HAVING sum(c) > 0
)
SELECT *, psi > 0.2 AS is_alert FROM stability
