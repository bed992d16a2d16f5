SELECT location_id, datetime, min(fetched_at) AS fetched_at,
    * EXCLUDE (location_id, datetime, fetched_at), count(*) AS n_copies
FROM hourly_obs GROUP BY ALL
