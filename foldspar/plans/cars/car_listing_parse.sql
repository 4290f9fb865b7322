WITH texts AS (
    SELECT *, regexp_replace(milage, ' mi\.|[$,]', '', 'g') AS m, regexp_replace(price, ' mi\.|[$,]', '', 'g') AS p,
        trim(upper(transmission)) AS t
    FROM car_listings
)
SELECT id,
    if(regexp_full_match(m, '[0-9]+'), try_cast(m AS INT), NULL) AS miles,
    if(regexp_full_match(p, '[0-9]+'), try_cast(p AS INT), NULL) AS price_value,
    try_cast(regexp_extract(engine_text, '([0-9]+(\.[0-9]+)?)HP ', 1) AS DOUBLE) AS hp,
    try_cast(regexp_extract(engine_text, '([0-9]+(\.[0-9]+)?)(L| Liter)', 1) AS DOUBLE) AS displacement,
    coalesce(nullif(trim(replace(
        regexp_extract(engine_text, '[^ ]+ Cylinder Engine|Electric Motor| [VI][0-9]+ '), ' Cylinder Engine', '')), ''),
        'Unknown') AS engine_type,
    -- The fuel phrases of engine descriptions.
    coalesce(nullif(regexp_extract(engine_text,
        '(?s)Gasoline Fuel|Flex Fuel Capability|Diesel Fuel|Gasoline/Mild Electric Hybrid|Gas/Electric Hybrid'
        || '|Plug-In Electric/Gas|Electric Fuel System|[0-9]+V .*|DOHC Turbo|Turbo'), ''), 'Unknown') AS engine_fuel,
    coalesce(try_cast(regexp_extract(t, '^([0-9]+)[- ]SPEED', 1) AS INT), 0) AS speed,
    CASE coalesce(trim(regexp_replace(t, '^[0-9]+[- ]SPEED', '')), '')
        WHEN '' THEN 'Unknown' WHEN 'AUTOMATIC' THEN 'A/T' WHEN 'AT' THEN 'A/T'
        WHEN 'MANUAL' THEN 'M/T' WHEN 'MT' THEN 'M/T'
        ELSE trim(regexp_replace(t, '^[0-9]+[- ]SPEED', '')) END AS gearbox,
    coalesce(clean_title = 'Yes', false) AS has_title
FROM texts
