"""DuckDB reference queries used to independently validate the player reports."""

from playledger.games.sql import ALL_GAMES_CTE

EXPERIMENT_ARMS = """
SELECT player_id,
       (('0x' || md5('42:' || player_id)[:8])::BIGINT % 7)::INT AS arm,
       'IOTSZJL'[arm + 1] AS label
FROM players
"""

EXPERIMENT_READOUT = f"""
WITH {ALL_GAMES_CTE},
best AS (
    SELECT arm, coalesce(max(points), 0) AS points
    FROM ({EXPERIMENT_ARMS}) LEFT JOIN games USING (player_id)
    GROUP BY arm, player_id
)
SELECT arm, count(*) AS n_players, avg(points) AS mean_points,
       stddev_samp(points) / sqrt(count(*)) AS std_error
FROM best
GROUP BY arm
"""

PEAK_CONCURRENCY = """
WITH spells AS (
    SELECT ts, least(ts + INTERVAL 30 SECOND,
                     lead(ts) OVER (PARTITION BY player_id ORDER BY ts)) AS ends
    FROM game_events
),
edges AS (
    SELECT ts AS instant, 1 AS change FROM spells
    UNION ALL SELECT ends, -1 FROM spells
    UNION ALL SELECT ends::DATE::TIMESTAMP, 0 FROM spells
),
levels AS (
    SELECT instant, (sum(sum(change)) OVER (ORDER BY instant))::BIGINT AS level
    FROM edges GROUP BY instant
)
SELECT instant::DATE AS active_day, level AS peak_players, instant AS peak_at
FROM levels
WHERE level > 0
QUALIFY row_number() OVER (PARTITION BY active_day ORDER BY level DESC, instant) = 1
"""

PLAYER_RETENTION = """
WITH members AS (
    SELECT player_id, date_trunc('week', joined_at)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM players
)
SELECT cohort_week, ((ts::DATE - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT player_id) AS n_active, n_active / cohort_size AS retention
FROM members JOIN game_events USING (player_id)
WHERE ts >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
"""
