WITH days AS (
    SELECT * FROM daily_obs
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY fetched_at DESC) = 1
), trends AS (
    SELECT location_id, datetime, temp, least(dayofyear(datetime), 365) AS phase,
        CASE WHEN datetime - 182 >= min(datetime) OVER w AND datetime + 182 <= max(datetime) OVER w THEN
            avg(temp) OVER (w ORDER BY datetime RANGE BETWEEN INTERVAL 182 DAY PRECEDING AND INTERVAL 182 DAY FOLLOWING)
        END AS trend
    FROM days WINDOW w AS (PARTITION BY location_id)
), effects AS (
    SELECT location_id, phase, avg(temp - trend) - avg(avg(temp - trend)) OVER (PARTITION BY location_id) AS seasonal
    FROM trends GROUP BY location_id, phase
)
SELECT location_id, datetime, temp, trend, seasonal, temp - trend - seasonal AS residual
FROM trends JOIN effects USING (location_id, phase)
