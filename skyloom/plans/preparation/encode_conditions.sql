WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY datetime) - 1 AS i,
        count(*) OVER (PARTITION BY location_id) AS n
    FROM days
), split AS (
    SELECT * EXCLUDE (i, n), if(i < n * 8 // 10, 'train', 'test') AS split FROM numbered
), categories AS (
    SELECT conditions AS category, row_number() OVER (ORDER BY conditions NULLS LAST)::INT - 1 AS code
    FROM split WHERE split = 'train' GROUP BY conditions
), names AS (
    SELECT *, if(code = 0, NULL, 'conditions_' || regexp_replace(coalesce(category, 'nan'), '\W', '_', 'g'))
        AS dummy_name
    FROM categories
), clashes AS (
    SELECT *, count(dummy_name) OVER (PARTITION BY dummy_name) > 1 AS clash FROM names
)
SELECT location_id, datetime, split, conditions, coalesce(code, -1) AS label_code, dummy_name,
    coalesce(clash, false) AS name_clash
FROM split LEFT JOIN clashes ON conditions IS NOT DISTINCT FROM category
