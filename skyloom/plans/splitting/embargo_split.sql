WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY datetime) - 1 AS i,
        count(*) OVER (PARTITION BY location_id) AS n
    FROM hours
)
SELECT location_id, datetime, i AS row_position,
    CASE WHEN i >= n * 8 // 10 THEN 'test' WHEN i >= n * 8 // 10 - 720 THEN 'embargo' ELSE 'train' END AS split
FROM numbered
