WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), cells AS (
    SELECT location_id, datetime, column_name, x FROM hours UNPIVOT (x FOR column_name IN (
        temp, feelslike, dew, humidity, precip, precipprob, snow, snowdepth, windgust, windspeed, winddir,
        sealevelpressure, cloudcover, visibility, solarradiation, solarenergy, uvindex, severerisk
    ))
), ranges AS (
    SELECT column_name, count(*) AS total, if(min(x) = max(x), 0.5, 0) AS margin,
        min(x) - margin AS low, (max(x) + margin - low) / 50 AS width
    FROM cells GROUP BY column_name
), counts AS (
    SELECT column_name, least(floor((x - low) / width + 1e-9), 49)::INT AS bin, count(*) AS n
    FROM cells JOIN ranges USING (column_name) GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(50))::INT AS bin FROM ranges
)
SELECT column_name, bin, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end,
    coalesce(n, 0) AS n_values, n_values / width / total AS density
FROM bins LEFT JOIN counts USING (column_name, bin)
