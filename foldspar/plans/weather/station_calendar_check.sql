WITH steps AS (
    SELECT *, coalesce(day_no - lag(day_no) OVER (PARTITION BY station_id ORDER BY day_no) - 1, 0) AS gap
    FROM (SELECT DISTINCT * FROM weather_days)
)
SELECT station_id, count(*) AS days, count(*) FILTER (gap > 0) AS gaps,
    max(day_no) - min(day_no) + 1 - count(*) AS missing_days, max(gap) AS longest_gap,
    count(*) FILTER (reported_day <> day_no % 365 + 1) AS mistyped_days
FROM steps GROUP BY station_id
