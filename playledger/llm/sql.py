"""DuckDB SQL reference implementations for a subset of the queries."""

EXACT_DUPLICATES = """
WITH lowered AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents)
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
    doc_id = max(doc_id) OVER equals AS kept, sha256(content) AS text_sha256
FROM lowered WINDOW equals AS (PARTITION BY content)
"""

TEXTS_WITHOUT_REPEATS = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
trimmed AS (
    SELECT *, regexp_replace(line, '^[ \t\r\f\v]+|[ \t\r\f\v]+$', '', 'g') AS content FROM lines),
runs AS (
    SELECT doc_id, line_no, [line_no, lead(line_no) OVER doc, lead(line_no, 2) OVER doc] AS numbers,
        [content, lead(content) OVER doc, lead(content, 2) OVER doc] AS contents
    FROM trimmed WHERE content <> '' WINDOW doc AS (PARTITION BY doc_id ORDER BY line_no)),
windows AS (
    SELECT doc_id, line_no, numbers[n] AS last_no, contents[1 : n] AS passage
    FROM runs, (VALUES (1), (2), (3)) AS lengths(n)
    WHERE n = 3 OR len(regexp_extract_all(array_to_string(passage, ' '), '[^ \t\r\f\v]+')) > 50),
covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(line_no, last_no)) AS line_no, true AS goes
    FROM (SELECT * FROM windows WHERE last_no IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, line_no) > 1)),
rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(goes) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '') AS text
    FROM lines LEFT JOIN covered USING (doc_id, line_no) GROUP BY doc_id)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(CASE WHEN len(words) = 0 THEN [text] ELSE list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda i: array_to_string(words[i : i + 4], ' ')) END) AS shingle
    FROM worded),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b USING (shingle) GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING similarity >= 0.8),
reached(doc_id, partner) AS (
    SELECT doc_id, partner FROM links
    UNION SELECT reached.doc_id, links.partner
    FROM reached JOIN links ON links.doc_id = reached.partner)
SELECT doc_id, class_id, count(*) - 1 AS n_links, count(*) FILTER (similarity = 1) - 1 AS n_copies
FROM links
JOIN (SELECT doc_id, min(partner) AS class_id FROM reached GROUP BY doc_id) USING (doc_id)
GROUP BY doc_id, class_id
"""

_ASSIGNMENT_SUBQUERY = """(
    SELECT vec_id, part, min({{'error': error, 'entry': entry}}) AS best
    FROM (SELECT vec_id, part, entry, sum((x - c) * (x - c)) AS error
        FROM components JOIN {books} USING (part, place) GROUP BY vec_id, part, entry)
    GROUP BY vec_id, part)"""

_CENTROID_UPDATE_SUBQUERY = f"""(
    SELECT part, entry, place, coalesce((total - (total % n + n) % n) // n, c) AS c
    FROM {{books}} LEFT JOIN (
        SELECT part, best.entry AS entry, place, sum(x) AS total, count(*) AS n
        FROM components JOIN {_ASSIGNMENT_SUBQUERY} USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place))"""

VECTOR_CODES = f"""
WITH kept AS (
    SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS number, len(embedding) // 16 AS width
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
components AS (
    SELECT vec_id, number, i // width AS part, i % width AS place,
        floor(256 * embedding[i + 1]::DOUBLE)::BIGINT AS x
    FROM (SELECT *, unnest(range(len(embedding))) AS i FROM kept)),
seeds AS (SELECT part, number AS entry, place, x AS c FROM components WHERE number < 64),
once AS {_CENTROID_UPDATE_SUBQUERY.format(books="seeds")},
twice AS {_CENTROID_UPDATE_SUBQUERY.format(books="once")},
coded AS (
    SELECT vec_id, string_agg(printf('%02x', best.entry), '' ORDER BY part) AS code,
        sum(best.error)::BIGINT AS error
    FROM {_ASSIGNMENT_SUBQUERY.format(books="twice")} GROUP BY vec_id)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(c, ',' ORDER BY part, entry, place)) FROM twice) AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
"""

SOURCE_DIVERGENCES = r"""
WITH docs AS (
    SELECT row_number() OVER () AS number, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source, translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
uses AS (
    SELECT number, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs),
vocabulary AS (
    SELECT lang, term,
        1 + 1000000000 * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT number) >= 3),
shares AS (
    SELECT lang, source, term, q, count(number) AS n_uses,
        1 + 1000000000 * (n_uses + 1) // sum(n_uses + 1) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term, q),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
valued AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN (SELECT DISTINCT lang, source AS item FROM docs) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT
    FROM shares WHERE n_uses > 0 AND p > q)
SELECT *,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM valued QUALIFY part = 'pair' OR rank <= 200
"""
