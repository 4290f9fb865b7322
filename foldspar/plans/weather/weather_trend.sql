WITH cells AS (
    SELECT station_id, feature, day_no, v
    FROM (SELECT DISTINCT * REPLACE (rainfall::DOUBLE AS rainfall) FROM weather_days WHERE src = 'train')
        UNPIVOT (v FOR feature IN (pressure, temperature, dewpoint, humidity, cloud, sunshine, windspeed, rainfall))
), trends AS (
    SELECT station_id, feature, count(mean) AS windows,
        if(max(mean) - min(mean) > 1e-9, corr(mean, day_no), NULL) AS trend_r
    FROM (
        SELECT *, if(count(*) OVER w = 365, avg(v) OVER w, NULL) AS mean FROM cells
        WINDOW w AS (PARTITION BY station_id, feature ORDER BY day_no ROWS 364 PRECEDING))
    GROUP BY station_id, feature
), ranked AS (
    SELECT station_id, feature, rank() OVER x + count(*) OVER x AS rank_a, rank() OVER y + count(*) OVER y AS rank_b
    FROM cells a JOIN cells b USING (station_id, feature) WHERE b.day_no = a.day_no - 365
    WINDOW x AS (PARTITION BY station_id, feature ORDER BY a.v), y AS (PARTITION BY station_id, feature ORDER BY b.v)
), seasons AS (
    SELECT station_id, feature, count(*) AS pairs,
        if(min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b), corr(rank_a, rank_b), NULL) AS seasonal_rho
    FROM ranked GROUP BY station_id, feature
)
SELECT station_id, feature, windows, trend_r, coalesce(pairs, 0) AS pairs, seasonal_rho
FROM trends LEFT JOIN seasons USING (station_id, feature)
