WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), parts AS (
    SELECT location_id, datetime, winddir, windspeed, sin(radians(winddir)) AS s0, cos(radians(winddir)) AS c0
    FROM hours
), sines_ends AS (
    SELECT *,
        last_value(if(s0 IS NULL, NULL, {v: s0, t: epoch(datetime), i: i}) IGNORE NULLS)
            OVER (PARTITION BY location_id ORDER BY datetime) AS a,
        last_value(if(s0 IS NULL, NULL, {v: s0, t: epoch(datetime)}) IGNORE NULLS)
            OVER (PARTITION BY location_id ORDER BY datetime DESC) AS b
    FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY datetime) AS i FROM parts)
), sines AS (
    SELECT * EXCLUDE (a, b, i),
        CASE WHEN s0 IS NOT NULL THEN s0
            WHEN i - a.i <= 6 THEN coalesce(a.v + (b.v - a.v) * (epoch(datetime) - a.t) / (b.t - a.t), a.v)
        END AS s
    FROM sines_ends
), bridged_ends AS (
    SELECT *,
        last_value(if(c0 IS NULL, NULL, {v: c0, t: epoch(datetime), i: i}) IGNORE NULLS)
            OVER (PARTITION BY location_id ORDER BY datetime) AS a,
        last_value(if(c0 IS NULL, NULL, {v: c0, t: epoch(datetime)}) IGNORE NULLS)
            OVER (PARTITION BY location_id ORDER BY datetime DESC) AS b
    FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY datetime) AS i FROM sines)
), bridged AS (
    SELECT * EXCLUDE (a, b, i),
        CASE WHEN c0 IS NOT NULL THEN c0
            WHEN i - a.i <= 6 THEN coalesce(a.v + (b.v - a.v) * (epoch(datetime) - a.t) / (b.t - a.t), a.v)
        END AS c
    FROM bridged_ends
), nearest AS (
    SELECT r.location_id, r.datetime, d.s, d.c
    FROM bridged r JOIN bridged d USING (location_id)
    WHERE r.s IS NULL AND r.windspeed IS NOT NULL AND d.s IS NOT NULL AND d.windspeed IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r.location_id, r.datetime ORDER BY round(abs(r.windspeed - d.windspeed), 6), d.datetime
    ) <= 5
), borrowed AS (
    SELECT location_id, datetime, avg(s) AS near_s, avg(c) AS near_c FROM nearest GROUP BY ALL
), means AS (
    SELECT location_id, avg(s) AS mean_s, avg(c) AS mean_c FROM bridged GROUP BY ALL
)
SELECT location_id, datetime, coalesce(s, near_s, mean_s) AS wd_sin, coalesce(c, near_c, mean_c) AS wd_cos,
    CASE WHEN sqrt(wd_sin * wd_sin + wd_cos * wd_cos) >= 1e-9
        THEN fmod(round(degrees(atan2(wd_sin, wd_cos)), 6) + 360, 360) END AS winddir_filled,
    CASE WHEN winddir IS NOT NULL THEN 'observed' WHEN s IS NOT NULL THEN 'interpolated'
        WHEN near_s IS NOT NULL THEN 'donors' WHEN mean_s IS NOT NULL THEN 'mean' ELSE 'none' END AS fill_source
FROM bridged LEFT JOIN borrowed USING (location_id, datetime) JOIN means USING (location_id)
