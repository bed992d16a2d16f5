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
), hour_elements AS (
    SELECT pull_id, day_index, location_id, fetched_at, obs_date,
        generate_subscripts(json_extract(d, '$.hours[*]'), 1)::INT - 1 AS hour_index,
        unnest(json_extract(d, '$.hours[*]')) AS h
    FROM pulled_days WHERE obs_date IS NOT NULL
), pulled_hours AS (
    SELECT *, obs_date + try_cast(h ->> 'datetime' AS TIME) AS full_datetime FROM hour_elements
    WHERE regexp_full_match(h ->> 'datetime', '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT pull_id, day_index, hour_index, location_id, fetched_at, obs_date, full_datetime,
    (h ->> 'temp')::DOUBLE AS temp,
    (h ->> 'feelslike')::DOUBLE AS feelslike,
    (h ->> 'dew')::DOUBLE AS dew,
    (h ->> 'humidity')::DOUBLE AS humidity,
    (h ->> 'precip')::DOUBLE AS precip,
    (h ->> 'precipprob')::DOUBLE AS precipprob,
    (h -> 'preciptype')::VARCHAR[] AS preciptype,
    (h ->> 'snow')::DOUBLE AS snow,
    (h ->> 'snowdepth')::DOUBLE AS snowdepth,
    (h ->> 'windgust')::DOUBLE AS windgust,
    (h ->> 'windspeed')::DOUBLE AS windspeed,
    (h ->> 'winddir')::DOUBLE AS winddir,
    (h ->> 'sealevelpressure')::DOUBLE AS sealevelpressure,
    (h ->> 'cloudcover')::DOUBLE AS cloudcover,
    (h ->> 'visibility')::DOUBLE AS visibility,
    (h ->> 'solarradiation')::DOUBLE AS solarradiation,
    (h ->> 'solarenergy')::DOUBLE AS solarenergy,
    (h ->> 'uvindex')::DOUBLE AS uvindex,
    (h ->> 'severerisk')::DOUBLE AS severerisk,
    h ->> 'conditions' AS conditions,
    h ->> 'icon' AS icon,
    (h -> 'stations')::VARCHAR[] AS stations
FROM pulled_hours
