WITH hours AS (
    SELECT * FROM hourly_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), cells AS (
    SELECT location_id, datetime, column_name, x FROM hours UNPIVOT (x FOR column_name IN (
        temp, humidity, precip, windspeed, winddir, sealevelpressure, cloudcover, solarradiation
    ))
), ranges (column_name, low, high) AS (
    VALUES ('temp', -5, 40), ('humidity', 0, 100), ('precip', 0, NULL), ('windspeed', 0, NULL),
        ('winddir', 0, 360), ('sealevelpressure', 950, 1050), ('cloudcover', 0, 100), ('solarradiation', 0, NULL)
)
SELECT location_id, datetime, column_name, x AS reading, if(x < low, 'low', 'high') AS side
FROM cells JOIN ranges USING (column_name) WHERE x < low OR x > high
