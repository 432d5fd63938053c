"""DuckDB SQL reference queries used to independently verify the password reports."""

from playledger.console.sql import LINES_CTE

VERDICTS_CTE = r"""
typed AS (SELECT *, regexp_replace(candidate, '\n\z', '') AS password FROM {source}),
verdicts AS (
    SELECT *,
           CASE WHEN candidate IS NULL THEN ['null'] ELSE list_filter([
               if(length(password) < 8, 'length', NULL),
               if(regexp_matches(password, '[a-z]'), NULL, 'lower'),
               if(regexp_matches(password, '[A-Z]'), NULL, 'upper'),
               if(regexp_matches(password, '\p{{Nd}}'), NULL, 'digit'),
               if(regexp_matches(password, '[!#$%&*?@]'), NULL, 'special'),
               if(regexp_full_match(password, '[a-zA-Z\p{{Nd}}!#$%&*?@]*'), NULL, 'alphabet')
           ], lambda rule: rule IS NOT NULL) END AS broken,
           len(broken) = 0 AS is_valid,
           coalesce(array_to_string(broken, ','), '') AS violations
    FROM typed
),
attempts AS (SELECT DISTINCT * FROM verdicts),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY prompt_id ORDER BY ts, attempt_id) AS try_no
    FROM attempts
),
tries AS (
    SELECT * FROM numbered
    QUALIFY try_no <= coalesce(min(try_no) FILTER (is_valid) OVER (PARTITION BY prompt_id), try_no)
)"""

_VERDICTS = VERDICTS_CTE.format(source="password_attempts")

ATTEMPT_VERDICTS = (
    f"WITH {_VERDICTS} SELECT attempt_id, is_valid, violations FROM attempts"
)

ROUTED_ATTEMPTS = f"""
WITH {_VERDICTS}
SELECT attempt_id, prompt_id, if(is_valid, 'accepted', 'rejected') AS destination FROM verdicts
"""

VIOLATIONS_BY_CHANNEL = f"""
WITH {_VERDICTS}
SELECT channel, rule, count(*) AS n_attempts
FROM (SELECT channel, unnest(if(is_valid, ['ok'], broken)) AS rule FROM attempts)
GROUP BY ALL
"""

REJECTED_TRIES = f"""
WITH {_VERDICTS}
SELECT prompt_id, ts, attempt_id, violations FROM tries WHERE NOT is_valid
"""

PROMPT_OUTCOMES = f"""
WITH {_VERDICTS}
SELECT prompt_id,
       coalesce(min(try_no) FILTER (is_valid), count(*)) AS n_attempts,
       arg_min(attempt_id, try_no) FILTER (is_valid) AS accepted_id,
       min(ts) FILTER (is_valid) AS accepted_at,
       count(*) - n_attempts AS n_ignored
FROM numbered
GROUP BY prompt_id
"""

FIRST_PASSWORDS = f"""
WITH {_VERDICTS}
SELECT player_id,
       arg_min(attempt_id, place) FILTER (is_valid) AS accepted_id,
       min(ts) FILTER (is_valid) AS accepted_at,
       coalesce(min(place) FILTER (is_valid), count(*)) AS n_attempts
FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY ts, attempt_id) AS place
    FROM attempts
)
GROUP BY player_id
"""

CURRENT_PASSWORDS = f"""
WITH {_VERDICTS}
SELECT player_id, attempt_id, ts AS set_at, count(*) OVER (PARTITION BY player_id) AS n_changes
FROM tries
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY ts DESC, attempt_id DESC) = 1
"""

RETRY_FUNNEL = f"""
WITH {_VERDICTS},
steps AS (
    SELECT try_no, count(*) AS n_reached, count(*) FILTER (is_valid) AS n_accepted
    FROM tries GROUP BY try_no
)
SELECT *,
       n_reached - n_accepted - lead(n_reached, 1, 0) OVER (ORDER BY try_no) AS n_gave_up,
       n_accepted / n_reached AS accept_rate
FROM steps
"""

VIOLATION_TRANSITIONS = f"""
WITH {_VERDICTS},
pairs AS (
    SELECT a.broken AS earlier, b.broken AS later
    FROM tries a JOIN tries b ON a.prompt_id = b.prompt_id AND a.try_no + 1 = b.try_no
),
rules AS (
    SELECT unnest(['length', 'lower', 'upper', 'digit', 'special', 'alphabet', 'null']) AS rule
)
SELECT rule,
       count(*) FILTER (rule IN earlier AND rule NOT IN later) AS n_fixed,
       count(*) FILTER (rule IN earlier AND rule IN later) AS n_kept,
       count(*) FILTER (rule NOT IN earlier AND rule IN later) AS n_introduced
FROM rules LEFT JOIN pairs ON rule IN list_concat(earlier, later)
GROUP BY rule
"""

POLICY_CHANGE_IMPACT = f"""
WITH {_VERDICTS},
variants AS (
    SELECT min_length, unnest([true, false]) AS alphabet_enforced
    FROM (SELECT unnest([6, 8, 10, 12, 14, 16]) AS min_length)
),
tried AS (
    SELECT *,
           length(password) >= min_length
               AND NOT (alphabet_enforced AND 'alphabet' IN broken) AS passes
    FROM variants LEFT JOIN attempts ON list_has_all(['length', 'alphabet'], broken)
)
SELECT min_length, alphabet_enforced,
       count(*) FILTER (passes) AS n_valid,
       count(*) FILTER (passes AND NOT is_valid) AS n_gained,
       count(*) FILTER (is_valid AND NOT passes) AS n_lost,
       count(DISTINCT player_id) FILTER (is_valid AND NOT passes) AS n_players_hit
FROM tried
GROUP BY ALL
"""

REJECTION_BURSTS = f"""
WITH {_VERDICTS}
SELECT attempt_id, player_id, ts,
       count(*) OVER (
           PARTITION BY player_id ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING) AS n_recent
FROM attempts
WHERE NOT is_valid
QUALIFY n_recent >= 5
"""

REUSED_PASSWORDS = f"""
WITH {_VERDICTS}
SELECT min(attempt_id) AS min_attempt_id, count(DISTINCT player_id) AS n_players,
       count(*) AS n_attempts, min(ts) AS first_seen, max(ts) AS last_seen
FROM attempts
WHERE is_valid
GROUP BY password
HAVING n_players >= 2
"""

ECHOED_PASSWORD_LEAKS = rf"""
WITH {_VERDICTS}, {LINES_CTE.format(source="console_lines")},
words AS (
    SELECT line_id, player_id, unnest(regexp_extract_all(line_text, '[^ \t\r\n]+')) AS password
    FROM lines WHERE echoed
),
own AS (
    SELECT player_id, password, min(attempt_id) AS attempt_id
    FROM attempts WHERE is_valid GROUP BY ALL
)
SELECT line_id, player_id, count(*) AS n_hits, min(attempt_id) AS min_attempt_id
FROM words JOIN own USING (player_id, password)
GROUP BY ALL
"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE {_VERDICTS},
rare AS (
    SELECT * FROM (SELECT DISTINCT password, player_id FROM attempts WHERE is_valid)
    QUALIFY count(*) OVER (PARTITION BY password) BETWEEN 2 AND 5
),
reached(player_id, origin) AS (
    SELECT player_id, player_id FROM password_attempts
    UNION
    SELECT b.player_id, origin
    FROM reached JOIN rare a USING (player_id) JOIN rare b USING (password)
    WHERE origin < b.player_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT player_id, min(origin) AS group_id FROM reached GROUP BY player_id)
"""
