WITH texts AS (
    SELECT *, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text FROM daily_csv_lines
), records AS (
    SELECT *, [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
        FOR x IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM texts WHERE text <> ''
), judged AS (
    SELECT *,
        CASE WHEN len(fields) <> 14 THEN 'bad_shape'
            WHEN NOT regexp_full_match(fields[1], '\d{4}-\d\d-\d\d') OR try_cast(fields[1] AS DATE) IS NULL
            THEN 'bad_date' ELSE 'ok' END AS status,
        if(status = 'ok', fields, []) AS f
    FROM records WHERE fields[1] <> 'datetime'
), typed AS (
    SELECT *,
        [if(regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(x AS DOUBLE), NULL)
            FOR x IN f[2:11]] AS n,
        [if(regexp_full_match(x, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d'), try_cast(x AS TIMESTAMP), NULL)
            FOR x IN f[12:13]] AS t
    FROM judged
)
SELECT file_id, line_no, location_id, status, f[1]::DATE AS datetime,
    n[1] AS temp, n[2] AS dew, n[3] AS humidity, n[4] AS precip, n[5] AS precipcover, n[6] AS windspeed,
    n[7] AS winddir, n[8] AS sealevelpressure, n[9] AS cloudcover, n[10] AS solarradiation,
    t[1] AS sunrise, t[2] AS sunset, nullif(f[14], '') AS conditions,
    (len([x FOR x IN f[2:13] IF x <> '']) - list_count(n) - list_count(t))::INT AS n_coerced
FROM typed
