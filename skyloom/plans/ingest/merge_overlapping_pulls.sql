WITH pulls AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.days[*]') END AS days
    FROM (SELECT DISTINCT * FROM api_payloads)
), elements AS (
    SELECT pull_id, location_id, fetched_at, generate_subscripts(days, 1)::INT - 1 AS day_index, unnest(days) AS d
    FROM pulls
), pulled_days AS (
    SELECT *,
        CASE WHEN regexp_full_match(d ->> 'datetime', '\d{4}-\d\d-\d\d') THEN try_cast(d ->> 'datetime' AS DATE) END
            AS obs_date
    FROM elements
), candidates AS (
    SELECT location_id, obs_date AS datetime, fetched_at, pull_id, day_index,
        (d ->> 'temp')::DOUBLE AS temp,
        (d ->> 'tempmax')::DOUBLE AS tempmax,
        (d ->> 'tempmin')::DOUBLE AS tempmin,
        (d ->> 'dew')::DOUBLE AS dew,
        (d ->> 'humidity')::DOUBLE AS humidity,
        (d ->> 'precip')::DOUBLE AS precip,
        (d ->> 'precipcover')::DOUBLE AS precipcover,
        (d ->> 'windspeed')::DOUBLE AS windspeed,
        (d ->> 'winddir')::DOUBLE AS winddir,
        (d ->> 'sealevelpressure')::DOUBLE AS sealevelpressure,
        (d ->> 'cloudcover')::DOUBLE AS cloudcover,
        (d ->> 'solarradiation')::DOUBLE AS solarradiation,
        d ->> 'conditions' AS conditions
    FROM pulled_days WHERE obs_date IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM daily_obs
)
SELECT location_id, datetime, fetched_at, pull_id,
    CASE WHEN pull_id IS NULL THEN 'kept' WHEN bool_or(pull_id IS NULL) OVER w THEN 'updated' ELSE 'inserted' END
        AS action,
    temp, tempmax, tempmin, dew, humidity, precip, precipcover, windspeed, winddir, sealevelpressure,
    cloudcover, solarradiation, conditions
FROM candidates WINDOW w AS (PARTITION BY location_id, datetime)
QUALIFY row_number() OVER (w ORDER BY fetched_at DESC, pull_id DESC NULLS LAST, day_index DESC) = 1
