"""DuckDB SQL reference implementations of the game reports, for independent validation."""

_ROW_POINTS_EXPR = "CASE {0} WHEN 1 THEN 100 WHEN 2 THEN 300 WHEN 3 THEN 500 WHEN 4 THEN 800 ELSE 0 END"

GAMES_CTE = f"""
numbered AS (
    SELECT *,
           count(*) FILTER (event_type IN ('start', 'restart')) OVER (
               PARTITION BY {{player}} ORDER BY ts, event_id) AS game_no,
           if(event_type = 'lock' AND cleared > 0, cleared, 0)::BIGINT AS units
    FROM (SELECT DISTINCT * FROM {{source}})
),
counted AS (
    SELECT *, (sum(units) OVER game)::BIGINT AS total_units
    FROM numbered
    WINDOW game AS (PARTITION BY {{player}}, game_no ORDER BY ts, event_id)
    QUALIFY count(*) FILTER (event_type IN ('game_over', 'quit')) OVER (
        game ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
),
paid AS (
    SELECT *,
           total_units // 10 + 1 AS tier,
           (total_units - units) // 10 + 1 AS tier_before,
           {_ROW_POINTS_EXPR.format("units")} * tier_before AS earned
    FROM counted
),
games AS (
    SELECT {{player}}, game_no, min(ts) AS started_at, max(ts) AS ended_at,
           max(event_type) FILTER (event_type IN ('game_over', 'quit')) AS ended_by,
           count(*) FILTER (event_type = 'lock') AS n_locks,
           max(total_units) AS total_units, sum(earned)::BIGINT AS points, max(tier) AS tier
    FROM paid
    GROUP BY {{player}}, game_no
)"""

ALL_GAMES_CTE = GAMES_CTE.format(source="game_events", player="player_id")

_LOCKS_SUBQUERY = "(SELECT DISTINCT * FROM game_events WHERE event_type = 'lock')"

GAME_SCORES = f"""
WITH {ALL_GAMES_CTE}
SELECT *, greatest(100, 800 - 70 * (tier - 1)) AS interval_ms FROM games
"""

SCORE_CHANGES = f"""
WITH weeks AS (
    SELECT load_week, lead(load_week) OVER (ORDER BY load_week) AS next_week
    FROM (SELECT DISTINCT date_trunc('week', received_at)::DATE AS load_week FROM game_events)
),
loaded AS (SELECT e.*, load_week FROM game_events e JOIN weeks ON received_at < load_week + 7),
{GAMES_CTE.format(source="loaded", player="load_week, player_id")},
earlier AS (
    SELECT next_week AS load_week, player_id, game_no, total_units, points
    FROM games JOIN weeks USING (load_week)
    WHERE next_week IS NOT NULL
)
SELECT load_week, player_id, game_no,
       CASE WHEN e.points IS NULL THEN 'insert' WHEN g.points IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       g.total_units, g.points
FROM games g FULL JOIN earlier e USING (load_week, player_id, game_no)
WHERE g.points IS DISTINCT FROM e.points OR g.total_units IS DISTINCT FROM e.total_units
"""

GAME_NUMBERS = f"WITH {ALL_GAMES_CTE} SELECT event_id, player_id, game_no FROM numbered"

COUNTED_EVENTS = (
    f"WITH {ALL_GAMES_CTE} SELECT event_id, player_id, ts, event_type FROM counted"
)

ENRICHED_LOCKS = f"""
SELECT event_id, k.kind IS NOT NULL AS known_kind,
       coalesce(colour.r, 40) AS red, coalesce(colour.g, 40) AS green,
       coalesce(colour.b, 40) AS blue,
       {_ROW_POINTS_EXPR.format("cleared")}::BIGINT AS base_points
FROM {_LOCKS_SUBQUERY} l LEFT JOIN piece_kinds k ON l.kind = k.kind
"""

LIFETIME_POINTS = f"""
WITH totals AS (
    SELECT *,
           if(cleared > 0, cleared, 0) AS units,
           (sum(units) OVER (PARTITION BY player_id ORDER BY ts, event_id))::BIGINT AS total_units
    FROM {_LOCKS_SUBQUERY}
)
SELECT event_id, player_id, total_units,
       (sum({_ROW_POINTS_EXPR.format("units")} * ((total_units - units) // 10 + 1)) OVER (
           PARTITION BY player_id ORDER BY ts, event_id))::BIGINT AS points,
       total_units // 10 + 1 AS tier,
       greatest(100, 800 - 70 * (tier - 1)) AS interval_ms
FROM totals
"""

NEXT_LOCKS = f"""
SELECT event_id, player_id, kind,
       lead(event_id) OVER player AS next_event_id,
       lead(ts) OVER player AS next_ts,
       lead(kind) OVER player AS next_kind
FROM {_LOCKS_SUBQUERY}
WINDOW player AS (PARTITION BY player_id ORDER BY ts, event_id)
"""

DAILY_LEADERBOARD = f"""
WITH {ALL_GAMES_CTE},
best AS (
    SELECT started_at::DATE AS game_day, player_id, max(points) AS points FROM games GROUP BY ALL
)
SELECT game_day,
       (row_number() OVER (PARTITION BY game_day ORDER BY points DESC, player_id))::INT AS place,
       player_id, points, handle
FROM best LEFT JOIN players USING (player_id)
QUALIFY place <= 10
"""

TIER_PROGRESSION = f"""
WITH {ALL_GAMES_CTE},
entries AS (
    SELECT player_id, game_no, 1 AS tier, started_at AS ts FROM games
    UNION ALL
    SELECT player_id, game_no, tier, ts FROM paid WHERE tier > tier_before
)
SELECT e.tier,
       count(*) AS n_games,
       count(*) FILTER (ended_by = 'game_over' AND g.tier = e.tier) AS n_lost,
       list_sort(list((epoch_us(ts) - epoch_us(started_at)) // 1000))[(count(*) + 1) // 2]
           AS median_entry_ms
FROM entries e JOIN games g USING (player_id, game_no)
GROUP BY e.tier
"""

CLEAR_STREAKS = f"""
WITH {ALL_GAMES_CTE},
locks AS (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_no ORDER BY ts, event_id) AS lock_no
    FROM counted WHERE event_type = 'lock'
),
clears AS (
    SELECT *,
           lock_no - row_number() OVER (PARTITION BY player_id, game_no ORDER BY lock_no) AS island
    FROM locks WHERE units > 0
)
SELECT arg_min(event_id, lock_no) AS first_event_id, arg_max(event_id, lock_no) AS last_event_id,
       player_id, game_no, count(*) AS n_locks, sum(units)::BIGINT AS total_units
FROM clears
GROUP BY player_id, game_no, island
HAVING count(*) >= 2
"""

PIECE_FAIRNESS = f"""
WITH deals AS (SELECT * FROM {_LOCKS_SUBQUERY} WHERE kind IN ('I', 'J', 'L', 'O', 'S', 'T', 'Z')),
expected AS (
    SELECT app_version, count(*) AS n_deals, unnest(['I', 'J', 'L', 'O', 'S', 'T', 'Z']) AS kind
    FROM deals GROUP BY app_version
),
counts AS (
    SELECT e.*, count(event_id) AS n
    FROM expected e
    LEFT JOIN deals d ON d.kind = e.kind AND d.app_version IS NOT DISTINCT FROM e.app_version
    GROUP BY ALL
)
SELECT app_version, n_deals,
       sum(pow(n - n_deals / 7, 2) / (n_deals / 7)) AS chi_square,
       first(kind ORDER BY n, kind) AS rarest_kind,
       chi_square > 22.458 AS biased
FROM counts
GROUP BY app_version, n_deals
"""

EVENT_TRANSITIONS = """
WITH pairs AS (
    SELECT event_type AS from_type, lead(event_type) OVER player AS to_type,
           epoch_us(lead(ts) OVER player) - epoch_us(ts) AS gap_us
    FROM (SELECT DISTINCT * FROM game_events WHERE event_type IS NOT NULL)
    WINDOW player AS (PARTITION BY player_id ORDER BY ts, event_id)
)
SELECT from_type, to_type, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share,
       avg(gap_us) / 1000 AS mean_gap_ms
FROM pairs
WHERE to_type <> 'start'
GROUP BY from_type, to_type
"""

FREQUENT_INPUT_SEQUENCES = """
WITH turns AS (
    SELECT *,
           count(*) FILTER (event_type IN ('lock', 'start', 'restart')) OVER (
               PARTITION BY player_id ORDER BY ts, event_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS turn
    FROM (SELECT DISTINCT * FROM game_events)
),
placements AS (
    SELECT max(kind) FILTER (event_type = 'lock') AS kind,
           coalesce(string_agg(event_type, ',' ORDER BY ts, event_id) FILTER (
               event_type IN ('left', 'right', 'rotate', 'soft_drop', 'hard_drop')), '') AS inputs
    FROM turns
    GROUP BY player_id, turn
)
SELECT kind,
       (row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, inputs))::INT AS place,
       inputs, count(*) AS n_locks
FROM placements
WHERE kind IN ('I', 'J', 'L', 'O', 'S', 'T', 'Z')
GROUP BY kind, inputs
QUALIFY place <= 10
"""

PIECE_DROUGHTS = f"""
WITH deals AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY ts, event_id) AS deal_no
    FROM {_LOCKS_SUBQUERY}
    WHERE kind IN ('I', 'J', 'L', 'O', 'S', 'T', 'Z')
),
waits AS (
    SELECT kind, max(deal_no) OVER (PARTITION BY player_id) - deal_no AS n_later,
           lead(deal_no) OVER same_kind AS next_no, coalesce(next_no - deal_no - 1, n_later) AS wait
    FROM deals
    WINDOW same_kind AS (PARTITION BY player_id, kind ORDER BY deal_no)
)
SELECT kind, count(*) FILTER (n_later >= 20) AS n_observed,
       sum(wait) / nullif(count(next_no), 0) AS mean_wait, max(wait) AS longest_wait,
       count(*) FILTER (wait >= 20) / nullif(n_observed, 0) AS drought_share,
       pow(1 - 1 / 7, 20) AS expected_share
FROM waits
GROUP BY kind
"""

RELEASE_HEALTH = f"""
WITH {ALL_GAMES_CTE},
openings AS (
    SELECT player_id, game_no, app_version,
           lead(event_type, 1, 'none') OVER (PARTITION BY player_id ORDER BY game_no) AS followed_by
    FROM numbered
    WHERE event_type IN ('start', 'restart')
)
SELECT app_version, count(*) AS n_games, avg(points) AS mean_points,
       count(*) FILTER (ended_by = 'game_over') AS n_lost,
       count(*) FILTER (ended_by = 'quit') AS n_quit,
       count(*) FILTER (ended_by IS NULL AND followed_by = 'restart') AS n_restarted,
       count(*) FILTER (ended_by IS NULL AND followed_by <> 'restart') AS n_cut_off,
       n_cut_off / n_games AS cut_off_share
FROM games JOIN openings USING (player_id, game_no)
GROUP BY app_version
"""
