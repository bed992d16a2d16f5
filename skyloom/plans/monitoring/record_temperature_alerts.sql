WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), compared AS (
    SELECT *, min(temp) OVER w AS history_min, max(temp) OVER w AS history_max, count(*) OVER w AS n_history
    FROM hours WHERE temp IS NOT NULL
    WINDOW w AS (PARTITION BY location_id ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT location_id, datetime, temp, if(temp < history_min, 'low', 'high') AS side, history_min, history_max,
    n_history, if(side = 'low', history_min - temp, temp - history_max) AS margin
FROM compared WHERE temp < history_min OR temp > history_max
