WITH scaled AS (
    SELECT *, if(length_minutes IS NULL, NULL, (least(greatest(length_minutes, 5), 120) - 5) / 115) AS l,
        if(guest_popularity IS NULL, NULL, least(greatest(guest_popularity, 0), 100) / 100) AS g
    FROM episodes
), means AS (
    SELECT avg(l) AS mean_l, avg(g) AS mean_g, avg(length_minutes) AS mean_raw FROM scaled WHERE src = 'train'
)
SELECT id, src, coalesce(l, mean_l) AS length_scaled,
    sqrt(coalesce(l, if(mean_raw IS NULL, NULL, (least(greatest(mean_raw, 5), 120) - 5) / 115))) AS length_root,
    if(host_popularity IS NULL, NULL, least(greatest(host_popularity, 0), 100) / 100) AS host_scaled,
    coalesce(g, mean_g) AS guest_scaled,
    if(number_of_ads IS NULL OR number_of_ads > 4, 0, number_of_ads / 3) AS ads_scaled,
    l IS NULL AS length_missing, g IS NULL AS guest_missing
FROM scaled, means
