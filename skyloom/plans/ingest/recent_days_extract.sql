WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
)
SELECT * FROM hours WHERE datetime::DATE >= (SELECT max(datetime)::DATE - 15 FROM hourly_obs)
