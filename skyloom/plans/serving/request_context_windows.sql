WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), spans AS (
    SELECT location_id, min(datetime) AS first_time, max(datetime) AS last_time FROM hours GROUP BY ALL
), typed AS (
    SELECT *,
        CASE WHEN lower(trim(hourly_date, ' ')) LIKE 'now%' THEN requested_at::DATE
            WHEN regexp_matches(trim(hourly_date, ' '), '^\d{4}[-/]\d\d[-/]\d\d')
            THEN try_cast(replace(left(trim(hourly_date, ' '), 10), '/', '-') AS DATE) END AS typed_date,
        coalesce(typed_date, last_time::DATE)
            + to_hours(if(hourly_hour IS NULL, hour(last_time), least(greatest(hourly_hour, 0), 23))) AS wanted
    FROM forecast_requests JOIN spans USING (location_id)
), bases AS (
    SELECT request_id, t.location_id, coalesce(h.datetime, first_time) AS base_time
    FROM typed t ASOF LEFT JOIN hours h ON h.location_id = t.location_id AND wanted >= h.datetime
)
SELECT request_id, datetime, location_id, base_time, date_diff('hour', base_time, datetime)::INT AS offset_hours, temp
FROM bases JOIN hours USING (location_id)
WHERE datetime BETWEEN base_time - INTERVAL 23 HOUR AND base_time + INTERVAL 5 HOUR
