-- The size of each document, and the size and target of its source.
-- Sources reach their caps in the order of size per weight, and the true rate is the largest that any such
-- set of capped sources leaves to the others.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized
    GROUP BY source
), rates AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER capped, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER capped, 0)) AS rate
    FROM sources
    WINDOW capped AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(rate) FROM rates))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
