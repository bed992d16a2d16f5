WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY datetime, location_id) - 1 AS i, count(*) OVER () AS n
    FROM (SELECT DISTINCT location_id, datetime FROM hourly_obs)
)
SELECT location_id, datetime, i AS row_position, if(i < n * 8 // 10, 'train', 'test') AS two_way,
    CASE WHEN i < n * 8 // 10 THEN 'train' WHEN i < n * 9 // 10 THEN 'val' ELSE 'test' END AS three_way
FROM numbered
