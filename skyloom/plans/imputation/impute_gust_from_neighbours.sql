WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), donors AS (
    SELECT * FROM hours WHERE windspeed IS NOT NULL AND winddir IS NOT NULL AND windgust IS NOT NULL
), distances AS (
    SELECT r.location_id, r.datetime, d.location_id AS donor_location, d.datetime AS donor_time, d.windgust,
        coalesce(pow(r.windspeed - d.windspeed, 2), 0) + coalesce(pow(r.winddir - d.winddir, 2), 0) AS squared
    FROM hours r JOIN donors d ON r.windgust IS NULL AND coalesce(r.windspeed, r.winddir) IS NOT NULL
), nearest AS (
    SELECT location_id, datetime,
        unnest(min({rounded: round(squared, 6), donor_time: donor_time, donor_location: donor_location,
            distance: sqrt(squared), gust: windgust}, 5), recursive := true)
    FROM distances GROUP BY location_id, datetime
), estimates AS (
    SELECT location_id, datetime, count(*)::INT AS n,
        coalesce(avg(gust) FILTER (distance = 0), sum(gust / distance) / sum(1 / distance)) AS estimate
    FROM nearest GROUP BY ALL
)
SELECT location_id, datetime, coalesce(estimate, (SELECT avg(windgust) FROM donors)) AS windgust_filled,
    coalesce(n, 0) AS n_donors
FROM hours LEFT JOIN estimates USING (location_id, datetime) WHERE windgust IS NULL
