WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), chosen AS (
    SELECT r.request_id, r.location_id, r.requested_at, coalesce(h.datetime, first_time) AS observed_at,
        CASE WHEN h.datetime IS NOT NULL THEN 'asof' WHEN first_time IS NOT NULL THEN 'first' ELSE 'none' END AS matched
    FROM forecast_requests r
    LEFT JOIN (SELECT location_id, min(datetime) AS first_time FROM hours GROUP BY ALL) USING (location_id)
    ASOF LEFT JOIN hours h ON h.location_id = r.location_id AND r.requested_at >= h.datetime
)
SELECT request_id, c.location_id, matched, observed_at, temp, humidity, conditions,
    floor((epoch_us(requested_at) - epoch_us(observed_at)) / 1e6)::BIGINT AS age_seconds
FROM chosen c LEFT JOIN hours h ON h.location_id = c.location_id AND h.datetime = observed_at
