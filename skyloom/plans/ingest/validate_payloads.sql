WITH pulls AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.days[*]') END AS days
    FROM (SELECT DISTINCT * FROM api_payloads)
), elements AS (
    SELECT pull_id, location_id, fetched_at, generate_subscripts(days, 1)::INT - 1 AS day_index, unnest(days) AS d
    FROM pulls
), pulled_days AS (
    SELECT *,
        CASE WHEN regexp_full_match(d ->> 'datetime', '\d{4}-\d\d-\d\d') THEN try_cast(d ->> 'datetime' AS DATE) END
            AS obs_date
    FROM elements
), deliveries AS (
    SELECT pull_id, count(*) AS n_days, count(*) - count(obs_date) AS n_bad_dates,
        count(*) FILTER (coalesce(json_array_length(d -> 'hours'), 0) = 0) AS n_days_without_hours,
        sum(json_array_length(d -> 'hours'))::BIGINT AS n_hours,
        min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM pulled_days GROUP BY pull_id
)
SELECT pull_id, location_id,
    CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
        WHEN NOT json_valid(body) THEN 'malformed'
        WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
        WHEN coalesce(json_type(body, '$.days'), 'NULL') = 'NULL' THEN 'no_days'
        ELSE 'ok' END AS status,
    coalesce(n_days, 0) AS n_days, coalesce(n_bad_dates, 0) AS n_bad_dates,
    coalesce(n_days_without_hours, 0) AS n_days_without_hours, coalesce(n_hours, 0) AS n_hours,
    first_date, last_date
FROM pulls LEFT JOIN deliveries USING (pull_id)
