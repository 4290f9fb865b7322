-- The places at which the name of one of the four main license families stands word for word.
WITH parts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM parts
), pairs AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER along AS head,
           lead(word, 2) OVER along || ' ' || lead(word, 3) OVER along AS tail
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), hits AS (
    SELECT doc_id, place,
           CASE WHEN head = 'gnu general' AND tail = 'public license' THEN 'gpl'
                WHEN head = 'apache license' THEN 'apache'
                WHEN head = 'cc by' THEN 'cc-by'
                WHEN head = 'mit license' THEN 'mit' END AS family_name
    FROM pairs
    WHERE family_name IS NOT NULL
)
SELECT doc_id,
       any_value(len(words)) AS n_words,
       count(place) AS n_base,
       min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT family_name, ',' ORDER BY family_name), '') AS base_labels
FROM parts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
