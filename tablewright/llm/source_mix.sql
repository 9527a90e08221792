WITH RECURSIVE sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
),
levels(step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT (1.5::DOUBLE * sum(source_size) - 2 * sum(if(level * weight >= 2 * source_size, source_size, 0)))
            / sum(weight) FILTER (level * weight < 2 * source_size)
        FROM sources)
    FROM levels WHERE step < (SELECT count(*) FROM sources)
),
targets AS (
    SELECT source, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target FROM sources
),
rates AS (SELECT *, coalesce(target / nullif(source_size, 0), 0) AS rate FROM targets)
SELECT doc_id, size, source_size, target,
    size * (floor(rate)::BIGINT
        + ((('0x' || sha256(concat('0:', doc_id))[:8])::BIGINT + 0.5) / 4294967296 < rate - floor(rate))::INT) AS taken
FROM sized JOIN rates ON sized.source IS NOT DISTINCT FROM rates.source
