-- Each podcast's days, times and moods, described by their declared order.
WITH orders(column_name, domain) AS (
    VALUES ('publication_day', ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']),
           ('publication_time', ['Dawn', 'Midday', 'Dusk', 'Late']),
           ('sentiment', ['Gloomy', 'Even', 'Upbeat'])
), cells AS (
    SELECT podcast_name, column_name, domain, nullif(list_position(domain, value), 0) AS place
    FROM episodes UNPIVOT INCLUDE NULLS (value FOR column_name IN (publication_day, publication_time, sentiment))
    JOIN orders USING (column_name)
    WHERE podcast_name IS NOT NULL
)
SELECT podcast_name, column_name,
       count(*) - count(place) AS nulls,
       count(place) AS non_nulls,
       count(DISTINCT place) AS n_distinct,
       any_value(domain)[min(place)] AS min_value,
       any_value(domain)[max(place)] AS max_value,
       avg(place - 1) AS mean_code
FROM cells
GROUP BY podcast_name, column_name
