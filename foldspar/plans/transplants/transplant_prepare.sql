WITH lowered AS (
    SELECT * REPLACE (lower(dri_score) AS dri_score, lower(conditioning) AS conditioning,
        lower(donor_related) AS donor_related, lower(prim_disease) AS prim_disease)
    FROM transplants
), train AS (
    SELECT * FROM lowered WHERE src = 'train'
), modes AS (
    SELECT name, first(v ORDER BY n DESC, v) AS v
    FROM (SELECT name, v, count(*) AS n
          FROM train UNPIVOT (v FOR name IN (comorbidity_score, karnofsky_score, hla_match)) GROUP BY ALL)
    GROUP BY name
)
SELECT id,
    CASE lower(diabetes) WHEN 'yes' THEN 1 WHEN 'no' THEN -1 ELSE 0 END AS diabetes,
    CASE lower(cardiac) WHEN 'yes' THEN 1 WHEN 'no' THEN -1 ELSE 0 END AS cardiac,
    CASE lower(obesity) WHEN 'yes' THEN 1 WHEN 'no' THEN -1 ELSE 0 END AS obesity,
    p.diabetes IS NULL AS diabetes_na, p.cardiac IS NULL AS cardiac_na, p.obesity IS NULL AS obesity_na,
    p.hla_match IS NULL AS hla_match_na, p.donor_age IS NULL AS donor_age_na,
    if(lower(graft_type) = 'bone marrow', 1, 0) AS graft_type,
    coalesce(comorbidity_score, (SELECT v FROM modes WHERE name = 'comorbidity_score')) AS comorbidity_score,
    coalesce(karnofsky_score, (SELECT v FROM modes WHERE name = 'karnofsky_score')) AS karnofsky_score,
    coalesce(hla_match, (SELECT v FROM modes WHERE name = 'hla_match')) AS hla_match,
    coalesce(donor_age, (SELECT avg(donor_age) FROM train)) AS donor_age,
    if(dri_score IN (SELECT dri_score FROM train), dri_score, 'na') AS dri_score,
    if(conditioning IN (SELECT conditioning FROM train), conditioning, 'na') AS conditioning,
    if(donor_related IN (SELECT donor_related FROM train), donor_related, 'na') AS donor_related,
    if(prim_disease IS NULL OR prim_disease IN (SELECT prim_disease FROM train), prim_disease,
        (SELECT prim_disease FROM train WHERE prim_disease IS NOT NULL ORDER BY id LIMIT 1)) AS prim_disease
FROM lowered p
