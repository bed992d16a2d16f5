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
)
SELECT pull_id, day_index, location_id, fetched_at, obs_date AS datetime,
    (d ->> 'temp')::DOUBLE AS temp,
    (d ->> 'tempmax')::DOUBLE AS tempmax,
    (d ->> 'tempmin')::DOUBLE AS tempmin,
    (d ->> 'feelslike')::DOUBLE AS feelslike,
    (d ->> 'feelslikemax')::DOUBLE AS feelslikemax,
    (d ->> 'feelslikemin')::DOUBLE AS feelslikemin,
    (d ->> 'dew')::DOUBLE AS dew,
    (d ->> 'humidity')::DOUBLE AS humidity,
    (d ->> 'precip')::DOUBLE AS precip,
    (d ->> 'precipprob')::DOUBLE AS precipprob,
    (d ->> 'precipcover')::DOUBLE AS precipcover,
    (d ->> 'snow')::DOUBLE AS snow,
    (d ->> 'snowdepth')::DOUBLE AS snowdepth,
    (d ->> 'windgust')::DOUBLE AS windgust,
    (d ->> 'windspeed')::DOUBLE AS windspeed,
    (d ->> 'winddir')::DOUBLE AS winddir,
    (d ->> 'sealevelpressure')::DOUBLE AS sealevelpressure,
    (d ->> 'cloudcover')::DOUBLE AS cloudcover,
    (d ->> 'visibility')::DOUBLE AS visibility,
    (d ->> 'solarradiation')::DOUBLE AS solarradiation,
    (d ->> 'solarenergy')::DOUBLE AS solarenergy,
    (d ->> 'uvindex')::DOUBLE AS uvindex,
    (d ->> 'severerisk')::DOUBLE AS severerisk,
    CASE WHEN regexp_full_match(d ->> 'sunrise', '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN obs_date + try_cast(d ->> 'sunrise' AS TIME) END AS sunrise,
    CASE WHEN regexp_full_match(d ->> 'sunset', '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN obs_date + try_cast(d ->> 'sunset' AS TIME) END AS sunset,
    (d ->> 'moonphase')::DOUBLE AS moonphase,
    d ->> 'conditions' AS conditions,
    d ->> 'description' AS description,
    d ->> 'icon' AS icon,
    (d -> 'stations')::VARCHAR[] AS stations
FROM pulled_days WHERE obs_date IS NOT NULL
