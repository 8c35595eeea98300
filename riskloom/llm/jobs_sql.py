"""DuckDB reference queries for the corpus jobs expressible in SQL, used as test oracles."""

EXACT_DUPLICATE_GROUPS = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
       text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

REPEATED_LINE_REPORT = r"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM numbered
), keyed AS (
    SELECT *,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), shared AS (
    SELECT line_key, max(doc_id) AS keeper
    FROM (SELECT DISTINCT line_key, doc_id FROM keyed WHERE length(line_key) >= 40)
    GROUP BY line_key
    HAVING count(*) >= 5
), decided AS (
    SELECT keyed.*, shared.line_key IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN shared ON keyed.line_key = shared.line_key
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM decided
GROUP BY row_no, doc_id
"""
