"""DuckDB batch reference queries for validating the final results of the streaming jobs."""

from playledger.boards.sql import (
    CLAIMS_CTE,
    COVERED_CELLS_SUBQUERY,
    LAST_WRITES,
    ON_BOARD,
)
from playledger.console.sql import LINES_CTE
from playledger.games.sql import GAMES_CTE
from playledger.passwords.sql import VERDICTS_CTE

_ON_TIME = "(SELECT DISTINCT * FROM {} WHERE received_at <= ts + INTERVAL 1 HOUR)"

_LINES = LINES_CTE.format(source=_ON_TIME.format("console_lines"))
_VERDICTS = VERDICTS_CTE.format(source=_ON_TIME.format("password_attempts"))

LIVE_LINES_UNTIL_SENTINEL = f"""
WITH {_LINES} SELECT line_id, session_id, line_text, is_sentinel FROM lines WHERE NOT ignored
"""

LIVE_TRANSCRIPT = f"""
WITH {_LINES}
SELECT line_id, session_id, concat('출력된 문장: ', line_text, chr(10), repeat('-', 30)) AS rendered
FROM lines WHERE echoed
"""

LIVE_VERDICTS = f"""
WITH {VERDICTS_CTE.format(source="password_attempts")}
SELECT attempt_id, is_valid, violations FROM verdicts
"""

LIVE_TRIES = f"""
WITH {_VERDICTS} SELECT attempt_id, prompt_id, try_no, is_valid AS accepted FROM tries
"""

LIVE_REJECTION_RATES = f"""
WITH {_VERDICTS}
SELECT time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(earlier) AS window_start, channel,
       count(*) AS n_attempts, count(*) FILTER (NOT is_valid) AS n_rejected,
       n_rejected / n_attempts AS reject_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM attempts)
GROUP BY window_start, channel
"""

LIVE_SCORES = f"""
WITH {GAMES_CTE.format(source=_ON_TIME.format("game_events"), player="player_id")}
SELECT event_id, player_id, game_no, total_units,
       (sum(earned) OVER (PARTITION BY player_id, game_no ORDER BY ts, event_id))::BIGINT AS points,
       tier, greatest(100, 800 - 70 * (tier - 1)) AS interval_ms
FROM paid
WHERE event_type = 'lock'
"""

LIVE_IDLE_TIMEOUTS = f"""
WITH gaps AS (
    SELECT *,
           ts > lag(ts) OVER (PARTITION BY player_id ORDER BY ts) + INTERVAL '800 ms' AS opens
    FROM {_ON_TIME.format("game_events")}
)
SELECT player_id, max(ts) + INTERVAL 800 MILLISECOND AS fired_at, count(*) AS n_events
FROM (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY player_id ORDER BY ts) AS burst FROM gaps
)
GROUP BY player_id, burst
"""

INGEST_SUMMARY = """
SELECT ts::DATE AS event_day,
       CASE WHEN event_type IS NULL OR event_type NOT IN (
                'start', 'restart', 'left', 'right', 'rotate', 'soft_drop', 'hard_drop',
                'other_key', 'lock', 'game_over', 'quit') THEN 'bad_type'
            WHEN event_type = 'lock' AND shape IS NULL THEN 'bad_kind'
            WHEN event_type = 'lock' AND (cleared IS NULL OR cleared NOT BETWEEN 0 AND 4)
                THEN 'bad_cleared'
            WHEN dt_ms IS NULL OR dt_ms < 0 THEN 'bad_dt'
            ELSE 'ok' END AS status,
       count(DISTINCT event_id) AS n_events,
       count(DISTINCT player_id) AS n_players
FROM game_events LEFT JOIN piece_kinds USING (kind)
GROUP BY ALL
"""

LIVE_CELLS = LAST_WRITES

LIVE_CLAIM_ANSWERS = f"""
WITH {CLAIMS_CTE}
SELECT claim_id, lane_shift,
       CASE WHEN lane_shift = 0 THEN 'accepted' WHEN lane_shift IS NULL THEN 'refused'
            ELSE 'shifted' END AS verdict
FROM answers
"""

LIVE_INVALIDATIONS = f"""
WITH claims AS {_ON_TIME.format("piece_claims")},
writes AS (SELECT * FROM {_ON_TIME.format("cell_writes")} WHERE kind IS NOT NULL AND {ON_BOARD}),
hits AS (
    SELECT claim_id, w.ts AS hit_at
    FROM {COVERED_CELLS_SUBQUERY.format(source="claims")} c JOIN writes w USING (board_id, pos, lane)
    WHERE w.ts > c.ts AND w.ts <= c.ts + INTERVAL 60 SECOND
)
SELECT claim_id, count(hit_at) AS n_hits, min(hit_at) AS first_hit_at
FROM claims LEFT JOIN hits USING (claim_id)
GROUP BY claim_id
"""

LATE_ARRIVAL_PROFILE = """
WITH arrivals AS (
    SELECT 'console_lines' AS source_table, line_id AS id, session_id AS seq, ts, received_at
    FROM console_lines
    UNION SELECT 'password_attempts', attempt_id, prompt_id, ts, received_at FROM password_attempts
    UNION SELECT 'game_events', event_id, player_id, ts, received_at FROM game_events
),
trials AS (
    SELECT *, unnest([10, 60, 600, 3600, 86400]) AS delay_s
    FROM (SELECT unnest(['console_lines', 'password_attempts', 'game_events']) AS source_table)
)
SELECT source_table, delay_s, count(id) AS n_rows,
       count(*) FILTER (received_at > ts + to_seconds(delay_s)) AS n_late,
       count(DISTINCT seq) FILTER (received_at > ts + to_seconds(delay_s)) AS n_keys_hit
FROM trials LEFT JOIN arrivals USING (source_table)
GROUP BY ALL
"""

LIVE_VISITS = """
WITH known AS (
    SELECT DISTINCT user_id, ts, event_id, event_type
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
placed AS (
    SELECT *, row_number() OVER so_far AS place,
           count(*) FILTER (event_type = 'signup') OVER so_far AS n_signups,
           count(*) FILTER (event_type = 'purchase') OVER so_far AS n_purchases,
           ts > lag(ts) OVER so_far + INTERVAL 12 HOUR AS opens
    FROM known
    WINDOW so_far AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST)
),
valued AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY place) AS visit_no,
           CASE WHEN count(*) FILTER (event_type = 'error') OVER account > 0 THEN 0
                WHEN event_type = 'view' THEN 1 WHEN event_type = 'click' THEN 2
                WHEN event_type = 'purchase' THEN 4 ELSE 0 END AS units
    FROM placed
    WINDOW account AS (PARTITION BY user_id, n_signups ORDER BY place)
),
summed AS (
    SELECT *, (sum(units) OVER (PARTITION BY user_id, n_signups ORDER BY place))::BIGINT AS total
    FROM valued
),
paid AS (
    SELECT *, sum(CASE units WHEN 1 THEN 100 WHEN 2 THEN 300 WHEN 4 THEN 800 ELSE 0 END
                  * ((total - units) // 10 + 1))
              OVER (PARTITION BY user_id, n_signups ORDER BY place) AS earned
    FROM summed
)
SELECT user_id, max(ts) + INTERVAL 12 HOUR AS fired_at, count(*) AS n_events,
       count(*) FILTER (n_purchases = 0) AS n_before_purchase,
       arg_max(total, place) AS total_units, arg_max(earned, place)::BIGINT AS points,
       total_units // 10 + 1 AS tier
FROM paid
GROUP BY user_id, visit_no
"""

LIVE_OUTAGES = """
WITH heard AS (
    SELECT 'game_events' AS feed, app_version AS origin, received_at FROM game_events
    UNION SELECT 'password_attempts', channel, received_at FROM password_attempts
    UNION SELECT 'console_lines', NULL, received_at FROM console_lines
),
silences AS (
    SELECT feed, origin, received_at AS silent_since,
           lead(received_at) OVER (PARTITION BY feed, origin ORDER BY received_at) AS broken_at,
           coalesce(epoch_us(broken_at) - 1, epoch_us(max(received_at) OVER () + INTERVAL 1 HOUR))
               AS last_silent,
           (last_silent - epoch_us(received_at)) // 900000000 AS n_alarms
    FROM heard
)
SELECT feed, origin, silent_since + to_minutes(15 * number) AS signal_at, 'alarm' AS signal,
       silent_since, number AS n_alarms
FROM (SELECT *, unnest(range(1, n_alarms + 1)) AS number FROM silences)
UNION ALL
SELECT feed, origin, broken_at, 'recovery', silent_since, n_alarms
FROM silences
WHERE n_alarms > 0 AND broken_at IS NOT NULL
"""
