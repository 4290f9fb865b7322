WITH parsed AS (
    SELECT *, regexp_extract_all(sleep_duration, '[0-9]+')::DOUBLE[] AS numbers,
        if(len(numbers) = 2 AND numbers[1] > numbers[2], 8, list_avg(numbers)) AS h
    FROM survey_answers
)
SELECT id,
    if(city IS NULL OR count(*) OVER (PARTITION BY city) < 10, 'Noise', city) AS city,
    CASE WHEN profession IS NULL THEN 'Unknown' WHEN count(*) OVER (PARTITION BY profession) < 10 THEN 'Noise'
         ELSE profession END AS profession,
    CASE WHEN dietary_habits IN ('Yes', 'More Healthy') THEN 'Healthy'
         WHEN dietary_habits IN ('No', 'Less Healthy') THEN 'Unhealthy'
         WHEN count(dietary_habits) OVER (PARTITION BY dietary_habits) < 10 THEN 'Noise'
         ELSE dietary_habits END AS dietary_habits,
    CASE WHEN count(sleep_duration) OVER (PARTITION BY sleep_duration) >= 20 THEN sleep_duration
         WHEN h < 5 THEN 'Under 5 hours' WHEN h < 7 THEN '5-6 hours' WHEN h < 8 THEN '7-8 hours'
         WHEN h < 20 THEN 'Over 8 hours' ELSE 'Noise' END AS sleep_duration
FROM parsed
