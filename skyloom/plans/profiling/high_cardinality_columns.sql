SELECT column_name, count(DISTINCT x) AS n_distinct,
    CASE WHEN n_distinct > 50 THEN 'cardinality' WHEN column_name IN ('stations', 'conditions') THEN 'listed' END
        AS reason,
    reason IS NOT NULL AS is_dropped
FROM daily_obs UNPIVOT INCLUDE NULLS (x FOR column_name IN (name, conditions, description, icon, stations))
GROUP BY column_name
