"""Independent reference implementations of some of the corpus queries in DuckDB SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW equal AS (PARTITION BY content)
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS own FROM documents WHERE text != ''
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT doc_id, source, unnest(own) AS line, generate_subscripts(own, 1) AS number FROM split)
), spread AS (
    SELECT content, content != '' AND count(*) >= 5 AS goes
    FROM (SELECT DISTINCT content, source FROM lines) GROUP BY content
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text,
           count(*) AS n_lines, count(*) FILTER (goes) AS n_removed_lines
    FROM lines JOIN spread USING (content) GROUP BY doc_id
)
SELECT doc_id, coalesce(cleaned.text, documents.text) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
