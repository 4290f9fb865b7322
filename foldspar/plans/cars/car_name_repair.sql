WITH names AS (
    SELECT model_name, string_split(model_name, ' ') AS words, count(*) AS n
    FROM car_listings WHERE model_name IS NOT NULL GROUP BY model_name
), depths AS (
    SELECT model_name, words, count(*) FILTER (shared <> n) AS d
    FROM (SELECT *, sum(n) OVER (PARTITION BY k, words[1:k]) AS shared FROM names, range(1, 6) depths(k))
    GROUP BY ALL
), grouped AS (
    SELECT id, brand, if(d = 0, model_name, list_aggregate(words[1:d], 'string_agg', ' ')) AS model_group
    FROM car_listings LEFT JOIN depths USING (model_name)
), brands AS (
    SELECT model_group, first(brand ORDER BY n DESC, brand) AS usual
    FROM (SELECT model_group, brand, count(*) AS n FROM grouped WHERE brand IS NOT NULL GROUP BY ALL) GROUP BY 1
)
SELECT id, model_group, if(model_group IS NULL, brand, usual) AS brand_fixed, brand_fixed IS DISTINCT
    FROM brand AS changed
FROM grouped LEFT JOIN brands USING (model_group)
