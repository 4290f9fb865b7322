-- Each document's importance weight under hashed words, its noisy score, and its place in the drawn tenth.
WITH RECURSIVE texts AS (
    SELECT doc_id, true AS is_raw, text FROM documents
    UNION ALL
    SELECT NULL, false, text FROM benchmark
), words AS (
    SELECT doc_id, is_raw,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           )) AS word
    FROM texts
), shifts(byte, step, remainder) AS (
    -- DuckDB has no CRC-32, so its table is built from the reversed polynomial EDB88320.
    SELECT range, 0, range FROM range(256)
    UNION ALL
    SELECT byte, step + 1, xor(remainder >> 1, (remainder & 1) * 3988292384) FROM shifts WHERE step < 8
), hashed AS (
    SELECT word,
           (SELECT list(remainder ORDER BY byte) FROM shifts WHERE step = 8) AS remainders,
           [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(word), '..')] AS bytes
    FROM (SELECT DISTINCT word FROM words)
), buckets AS (
    SELECT word,
           xor(4294967295, list_reduce(
               list_prepend(4294967295, bytes), lambda crc, byte: xor(crc >> 8, remainders[1 + (xor(crc, byte) & 255)])
           )) % 10000 AS bucket
    FROM hashed
), features AS (
    SELECT doc_id, is_raw, bucket FROM words JOIN buckets USING (word)
), counts AS (
    SELECT bucket, count(*) FILTER (is_raw)::DOUBLE AS s, count(*) FILTER (NOT is_raw)::DOUBLE AS t
    FROM features
    GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), scored AS (
    SELECT doc_id,
           count(gain) AS n_features,
           coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
           (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform,
           weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM (SELECT doc_id FROM documents) LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored
    WHERE n_features >= 20
    QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT doc_id, n_features, weight, score, rank FROM scored LEFT JOIN drawn USING (doc_id)
