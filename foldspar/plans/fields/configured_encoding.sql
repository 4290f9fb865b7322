WITH train AS (
    SELECT * FROM field_samples WHERE src = 'train'
), fit AS (
    SELECT coalesce(list_sort(list_distinct(list(crop_type))), []) AS crops,
        coalesce(list_sort(list_distinct(list(soil_type))), []) AS soils,
        min(temperature) AS low, max(temperature) - min(temperature) AS span,
        avg(humidity) AS mean, stddev_pop(humidity) AS std, quantile_cont(nitrogen, [0.25, 0.5, 0.75]) AS q
    FROM train
)
SELECT id, crop_type || '__' || soil_type AS crop_soil,
    (SELECT count(*) FROM train t WHERE t.crop_type = s.crop_type AND t.soil_type = s.soil_type) AS crop_soil_count,
    coalesce(list_position(crops, crop_type) - 1, -1)::INT AS crop_code,
    [if(soil = soil_type, 1, 0) FOR soil IN soils[2:]] AS soil_onehot,
    (temperature - low) / if(span = 0, 1, span) AS temperature_minmax,
    (humidity - mean) / if(std = 0, 1, std) AS humidity_standard,
    (nitrogen - q[2]) / if(q[3] = q[1], 1, q[3] - q[1]) AS nitrogen_robust
FROM field_samples s, fit
