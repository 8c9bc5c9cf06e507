"""DuckDB reference implementations of the corpus queries expressible in SQL, over a view named ``documents``."""

BOILERPLATE_FREE_TEXTS_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, unnest(generate_series(1, len(parts))) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), boilerplate AS (
    SELECT content, true AS removed FROM trimmed WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT [source]) >= 10
), shortened AS (
    SELECT doc_id, count(removed) AS n_lines_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE removed IS NULL), '') AS text
    FROM trimmed LEFT JOIN boilerplate USING (content) GROUP BY doc_id
)
SELECT doc_id, shortened.text, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN shortened USING (doc_id)
"""

SHINGLE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(generate_series(1, len(words))) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own) AS shingle
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, n_shingles, (SELECT min(target) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id AND other <> doc_id) AS n_links
FROM sizes
"""
