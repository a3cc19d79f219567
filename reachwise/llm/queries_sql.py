"""DuckDB equivalents of the text queries that can be expressed in SQL. Ids must be unique.

These use full-string and all-pairs comparisons, whereas the operators use hashes and indexes.
"""

from string import ascii_lowercase, ascii_uppercase

from reachwise.llm.license_notices import NOTICES

_NOTICE_VALUES_SQL = ", ".join(
    "($${}$$, $${}$$, $${}$$)".format(*notice) for notice in NOTICES
)

LICENSE_MATCHES = rf"""
WITH texts AS (
    SELECT doc_id, NULL AS template, NULL AS license, text FROM documents
    UNION ALL SELECT NULL, * FROM (VALUES {_NOTICE_VALUES_SQL})),
words AS (
    SELECT doc_id, template, license, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pN]+') AS found FROM texts)),
shingles AS (
    SELECT DISTINCT doc_id, template, license,
        word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS shingle
    FROM words WINDOW own AS (PARTITION BY doc_id, template ORDER BY place)),
wanted AS (
    SELECT *, count(shingle) OVER (PARTITION BY template) AS size
    FROM shingles WHERE template IS NOT NULL)
SELECT held.doc_id, wanted.license, wanted.template, count(*)::INT AS shared_shingles,
    count(*) / size AS containment
FROM shingles held JOIN wanted USING (shingle)
WHERE held.template IS NULL
GROUP BY held.doc_id, wanted.license, wanted.template, size
HAVING containment >= 0.8
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(found) AS line, generate_subscripts(found, 1)::INT - 1 AS line_no
    FROM (SELECT doc_id, string_split(text, e'\n') AS found FROM documents)),
windows AS (
    SELECT doc_id, line_no, row_number() OVER own AS place,
        bare || e'\n' || lead(bare) OVER own || e'\n' || lead(bare, 2) OVER own AS passage
    FROM (SELECT *, trim(line, e' \t\r') AS bare FROM lines)
    WHERE bare <> '' WINDOW own AS (PARTITION BY doc_id ORDER BY line_no)),
repeats AS (
    SELECT doc_id, place FROM windows WHERE passage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
covered AS (
    SELECT doc_id, line_no, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM windows SEMI JOIN (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeats)
        USING (doc_id, place)),
spans AS (
    SELECT doc_id, min(line_no) AS first_line, max(line_no) AS last_line
    FROM covered GROUP BY doc_id, run),
removed AS (
    SELECT doc_id, list(struct_pack(first_line, last_line) ORDER BY first_line) AS found,
        sum(last_line - first_line + 1)::INT AS total
    FROM spans GROUP BY doc_id),
remaining AS (
    SELECT doc_id, string_agg(line, e'\n' ORDER BY line_no) AS rest
    FROM lines ANTI JOIN spans
        ON lines.doc_id = spans.doc_id AND line_no BETWEEN first_line AND last_line
    GROUP BY doc_id)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
    coalesce(found, []) AS removed_spans, coalesce(total, 0) AS removed_lines
FROM documents LEFT JOIN removed USING (doc_id) LEFT JOIN remaining USING (doc_id)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents),
words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place, len(found) AS n
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM lowered)),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reachable.doc_id, other FROM reachable JOIN links ON links.doc_id = reached)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id, size
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
        list_dot_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""
