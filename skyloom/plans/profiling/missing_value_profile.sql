WITH counts AS (
    SELECT 'hourly_obs' AS table_name, column_name, column_type, (SELECT count(*) FROM hourly_obs) AS n_rows, n
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM hourly_obs) ON COLUMNS(*) INTO NAME column_name VALUE n)
    JOIN (DESCRIBE hourly_obs) USING (column_name)
    UNION ALL
    SELECT 'daily_obs', column_name, column_type, (SELECT count(*) FROM daily_obs), n
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM daily_obs) ON COLUMNS(*) INTO NAME column_name VALUE n)
    JOIN (DESCRIBE daily_obs) USING (column_name)
)
SELECT table_name, column_name,
    CASE WHEN column_type IN ('DOUBLE', 'BIGINT', 'INTEGER') THEN 'numeric'
        WHEN column_type = 'VARCHAR' THEN 'text' ELSE 'time' END AS kind,
    n_rows, n_rows - n AS n_missing, 100 * n_missing / n_rows AS pct_missing, pct_missing > 80 AS is_dropped,
    row_number() OVER (PARTITION BY table_name ORDER BY n, column_name)::INT AS place
FROM counts
