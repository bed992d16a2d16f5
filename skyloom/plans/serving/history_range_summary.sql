WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), typed AS (
    SELECT *,
        CASE WHEN lower(trim(start_text, ' ')) LIKE 'now%' OR trim(start_text, ' ') = '' THEN requested_at::DATE
            WHEN regexp_matches(trim(start_text, ' '), '^\d{4}[-/]\d\d[-/]\d\d')
            THEN try_cast(replace(left(trim(start_text, ' '), 10), '/', '-') AS DATE) END AS a,
        CASE WHEN lower(trim(end_text, ' ')) LIKE 'now%' OR trim(end_text, ' ') = '' THEN requested_at::DATE
            WHEN regexp_matches(trim(end_text, ' '), '^\d{4}[-/]\d\d[-/]\d\d')
            THEN try_cast(replace(left(trim(end_text, ' '), 10), '/', '-') AS DATE) END AS b
    FROM history_requests
    LEFT JOIN (SELECT location_id, max(datetime) AS last_day FROM days GROUP BY ALL) USING (location_id)
), ranges AS (
    SELECT query_id, location_id, a IS NULL OR b IS NULL AS used_fallback,
        if(used_fallback, last_day - 30, least(a, b)) AS start_date,
        if(used_fallback, last_day, greatest(a, b)) AS end_date
    FROM typed
)
SELECT query_id, r.location_id, start_date, end_date, used_fallback, count(datetime) AS n_days,
    avg(temp) AS avg_temp, max(temp) AS max_temp, min(temp) AS min_temp
FROM ranges r LEFT JOIN days d ON d.location_id = r.location_id AND datetime BETWEEN start_date AND end_date
GROUP BY ALL
