WITH filled AS (
    SELECT station_id, day_no, sunshine, cloud, dewpoint,
        last_value(windspeed IGNORE NULLS) OVER w
            * cos(radians(last_value(winddirection IGNORE NULLS) OVER w)) AS cos_wd,
        last_value(windspeed IGNORE NULLS) OVER w
            * sin(radians(last_value(winddirection IGNORE NULLS) OVER w)) AS sin_wd,
        cloud * humidity / nullif(pressure, 0) AS chp, sunshine / nullif(humidity, 0) / nullif(pressure, 0) AS shp
    FROM (SELECT DISTINCT * FROM weather_days) WINDOW w AS (PARTITION BY station_id ORDER BY day_no)
), lagged AS (
    SELECT *, lag(value, 1) OVER w AS lag_1, lag(value, 2) OVER w AS lag_2, lag(value, 3) OVER w AS lag_3,
        lag(value, 4) OVER w AS lag_4, lag(value, 5) OVER w AS lag_5, lag(value, 6) OVER w AS lag_6,
        avg(value) OVER (w RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING) AS mean_24
    FROM filled UNPIVOT INCLUDE NULLS (value FOR feature IN (sunshine, cloud, dewpoint, cos_wd, sin_wd, chp, shp))
    WINDOW w AS (PARTITION BY station_id, feature ORDER BY day_no)
)
SELECT station_id, day_no, feature, (day_no % 365 + 1)::INT AS expected_day, value,
    last_value(COLUMNS('^(lag_.|mean_24)$') IGNORE NULLS) OVER (PARTITION BY station_id, feature ORDER BY day_no DESC)
FROM lagged
