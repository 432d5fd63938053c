"""DuckDB reference queries used to independently verify the console reports."""

LINES_CTE = """
lines AS (
    SELECT *,
           line_text IS NOT DISTINCT FROM '!quit' AS is_sentinel,
           count(*) FILTER (line_text = '!quit') OVER (
               PARTITION BY session_id ORDER BY ts, line_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS ignored,
           NOT is_sentinel AND NOT ignored AS echoed
    FROM (SELECT DISTINCT * FROM {source})
)"""

_CONSOLE_LINES_CTE = LINES_CTE.format(source="console_lines")

_FILE_LINES_CTE = r"""
texts AS (SELECT file_id, try(decode(body)) AS content FROM console_files),
matches AS (
    SELECT file_id, regexp_extract_all(content, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+') AS ended
    FROM texts
),
file_lines AS (
    SELECT file_id,
           generate_subscripts(ended, 1) - 1 AS line_no,
           rtrim(unnest(ended), chr(13) || chr(10)) AS line_text
    FROM matches
)"""

FILE_LINES = f"WITH {_FILE_LINES_CTE} SELECT * FROM file_lines"

FILE_TRANSCRIPTS = f"""
WITH {_FILE_LINES_CTE},
echoed AS (
    SELECT * FROM file_lines
    QUALIFY count(*) FILTER (line_text = '!quit') OVER (PARTITION BY file_id ORDER BY line_no) = 0
)
SELECT file_id, 2 * line_no AS out_no, '출력된 문장: ' || line_text AS out_line FROM echoed
UNION ALL
SELECT file_id, 2 * line_no + 1, repeat('-', 30) FROM echoed
"""

EXPORTED_LINE_COUNTS = """
SELECT line_text, count(DISTINCT line_id) AS n_lines
FROM console_lines
WHERE NOT contains(line_text, chr(10)) AND NOT contains(line_text, chr(13))
GROUP BY line_text
"""

RENDERED_TURNS = """
SELECT conv_id, turn, concat(role, ': ', text, chr(10), repeat('-', 30)) AS rendered
FROM conversations
"""

LINES_UNTIL_SENTINEL = f"""
WITH {_CONSOLE_LINES_CTE}
SELECT line_id, session_id, line_text, is_sentinel FROM lines WHERE NOT ignored
"""

SESSION_SUMMARY = rf"""
WITH {_CONSOLE_LINES_CTE}
SELECT session_id,
       min(ts) AS started_at,
       min(ts) FILTER (is_sentinel) AS closed_at,
       count(*) FILTER (echoed) AS n_echoed,
       count(*) FILTER (ignored) AS n_ignored,
       coalesce(sum(length(line_text)) FILTER (echoed), 0)::BIGINT AS n_chars,
       count(*) FILTER (echoed AND coalesce(line_text, '') = '') AS n_empty,
       count(*) FILTER (echoed AND regexp_full_match(
           regexp_replace(line_text, '[ \t!]', '', 'g'), '[qQ][uU][iI][tT]')) AS n_near_misses
FROM lines
GROUP BY session_id
"""

ARCHIVE_INDEX = r"""
WITH judged AS (
    SELECT DISTINCT ts::DATE AS archive_day, session_id, ts, line_id,
           if(regexp_matches(line_text, '[\r\n]'), NULL, line_text || chr(10)) AS content
    FROM console_lines
),
entries AS (
    SELECT archive_day, session_id, count(content) AS n_lines, count(*) - n_lines AS n_set_aside,
           coalesce(string_agg(content, '' ORDER BY ts, line_id), '') AS whole
    FROM judged
    GROUP BY archive_day, session_id
)
SELECT archive_day, session_id, n_lines, n_set_aside, strlen(whole) AS n_bytes,
       (sum(n_lines) OVER so_far - n_lines)::BIGINT AS first_line,
       (sum(n_bytes) OVER so_far - n_bytes)::BIGINT AS first_byte, sha256(whole) AS digest
FROM entries
WINDOW so_far AS (PARTITION BY archive_day ORDER BY session_id)
"""
