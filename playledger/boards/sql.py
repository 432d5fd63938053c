"""DuckDB SQL reference implementations of the board reports, for independent validation.

These queries use one row per cell, whereas the library uses bit-packed boards.
"""

ON_BOARD = "pos BETWEEN 0 AND 19 AND lane BETWEEN 0 AND 9"

COVERED_CELLS_SUBQUERY = """(
    SELECT * EXCLUDE (shape, line, entry, pos, lane),
           pos::BIGINT + i AS pos, lane::BIGINT + j AS lane
    FROM (
        SELECT *, generate_subscripts(line, 1) - 1 AS j, unnest(line) AS entry
        FROM (
            SELECT *, generate_subscripts(shape, 1) - 1 AS i, unnest(shape) AS line
            FROM (SELECT DISTINCT * FROM {source})
        )
    )
    WHERE entry <> 0
)"""

_CELLS_CTE = f"cells AS (SELECT DISTINCT * FROM board_cells WHERE {ON_BOARD})"

_DENSE_CTE = f"""{_CELLS_CTE},
dense AS (
    SELECT board_id, pos, lane, kind IS NOT NULL AS occupied, coalesce(kind, '.') AS kind
    FROM (
        SELECT board_id, (n // 10)::INT AS pos, (n % 10)::INT AS lane
        FROM (SELECT board_id, unnest(range(200)) AS n
              FROM (SELECT DISTINCT board_id FROM {{source}}))
    ) LEFT JOIN cells USING (board_id, pos, lane)
)"""

_SAVED_DENSE_CTE = _DENSE_CTE.format(source="boards")

CLAIMS_CTE = f"""{_CELLS_CTE},
covered AS {COVERED_CELLS_SUBQUERY.format(source="piece_claims")},
blocked AS (
    SELECT claim_id, list(shift) AS shifts
    FROM (SELECT *, unnest([0, -1, 1, -2, 2]) AS shift FROM covered) c
    LEFT JOIN cells b ON b.board_id = c.board_id AND b.pos = c.pos AND b.lane = c.lane + shift
    WHERE b.kind IS NOT NULL OR c.pos > 19 OR c.lane + shift NOT BETWEEN 0 AND 9
    GROUP BY claim_id
),
answers AS (
    SELECT *, [s FOR s IN [0, -1, 1, -2, 2] IF s NOT IN coalesce(shifts, [])][1] AS lane_shift
    FROM piece_claims LEFT JOIN blocked USING (claim_id)
),
fitting AS (
    SELECT * FROM covered WHERE claim_id IN (SELECT claim_id FROM answers WHERE lane_shift = 0)
)"""

CLAIMED_CELLS = f"""
SELECT claim_id, board_id, pos AS cell_pos, lane AS cell_lane
FROM {COVERED_CELLS_SUBQUERY.format(source="piece_claims")}
"""

CLAIM_VERDICTS = f"""
WITH {CLAIMS_CTE} SELECT DISTINCT claim_id, lane_shift IS NOT DISTINCT FROM 0 AS ok FROM answers
"""

CLAIM_SHIFTS = f"WITH {CLAIMS_CTE} SELECT DISTINCT claim_id, lane_shift FROM answers"

CLAIM_SLACK = f"""
WITH {CLAIMS_CTE}
SELECT claim_id, min(coalesce(b.pos, 20) - c.pos - 1) AS slack,
       min(c.pos - i) + slack AS landing_pos
FROM fitting c LEFT JOIN cells b ON b.board_id = c.board_id AND b.lane = c.lane AND b.pos > c.pos
GROUP BY claim_id
"""

CLAIM_CONFLICTS = f"""
WITH {CLAIMS_CTE},
contested AS (
    SELECT *, first(claim_id) OVER cell AS rival_id, first(ts) OVER cell AS rival_ts
    FROM fitting
    WHERE pos >= 0
    WINDOW cell AS (PARTITION BY board_id, pos, lane ORDER BY ts, claim_id)
    QUALIFY rival_id <> claim_id
)
SELECT claim_id, board_id, count(*) AS n_contested,
       first(rival_id ORDER BY rival_ts, rival_id) AS first_rival_id
FROM contested
GROUP BY claim_id, board_id
"""

_CHANGES_CTE = f"""{_CELLS_CTE},
changes AS (
    SELECT board_id, pos, lane, kind, '-infinity'::TIMESTAMP AS ts, NULL AS write_id FROM cells
    UNION ALL
    SELECT board_id, pos, lane, kind, ts, write_id
    FROM cell_writes
    WHERE {ON_BOARD}
    QUALIFY row_number() OVER (PARTITION BY board_id, pos, lane, ts ORDER BY write_id DESC) = 1
)"""

CLAIMS_AS_OF = f"""
WITH {_CHANGES_CTE},
seen AS (
    SELECT claim_id, c.pos, c.lane, w.kind
    FROM {COVERED_CELLS_SUBQUERY.format(source="piece_claims")} c
    ASOF LEFT JOIN changes w
        ON w.board_id = c.board_id AND w.pos = c.pos AND w.lane = c.lane AND w.ts <= c.ts
)
SELECT claim_id,
       count(*) FILTER (pos > 19 OR lane NOT BETWEEN 0 AND 9) AS n_outside,
       count(kind) AS n_blocked,
       n_outside + n_blocked = 0 AS ok
FROM (SELECT DISTINCT claim_id FROM piece_claims) LEFT JOIN seen USING (claim_id)
GROUP BY claim_id
"""

LAST_WRITES = f"""
WITH {_CHANGES_CTE}
SELECT board_id, pos, lane, kind, write_id
FROM changes
QUALIFY ts = max(ts) OVER (PARTITION BY board_id, pos, lane) AND kind IS NOT NULL
"""

UPDATED_CELLS = f"SELECT * EXCLUDE (write_id) FROM ({LAST_WRITES})"

CELL_HISTORY = f"""
WITH {_CHANGES_CTE},
real_changes AS (
    SELECT * FROM changes
    QUALIFY kind IS DISTINCT FROM lag(kind) OVER (PARTITION BY board_id, pos, lane ORDER BY ts)
)
SELECT board_id, pos, lane, count(kind) OVER cell AS version_no, kind,
       if(isfinite(ts), ts, NULL) AS valid_from, lead(ts) OVER cell AS valid_to
FROM real_changes
WINDOW cell AS (PARTITION BY board_id, pos, lane ORDER BY ts)
QUALIFY kind IS NOT NULL
"""

AUDIT_COUNTS = f"""
SELECT board_id, status, count(*) AS n_rows
FROM (
    SELECT board_id,
           CASE WHEN row_number() OVER (PARTITION BY board_id, pos, lane) > 1 THEN 'repeated'
                WHEN board_id NOT IN (SELECT board_id FROM boards) THEN 'no_board'
                WHEN NOT ({ON_BOARD}) THEN 'out_of_bounds'
                WHEN kind NOT IN (SELECT kind FROM piece_kinds) THEN 'unknown_kind'
                ELSE 'ok' END AS status
    FROM board_cells
)
GROUP BY ALL
"""

DENSE_BOARDS = f"WITH {_SAVED_DENSE_CTE} SELECT * FROM dense"

FULL_ROW_COUNTS = f"""
WITH {_SAVED_DENSE_CTE}
SELECT board_id, count(*) FILTER (complete) AS n_complete
FROM (SELECT board_id, bool_and(occupied) AS complete FROM dense GROUP BY board_id, pos)
GROUP BY board_id
"""

_COMPACTED_CTE = """
complete AS (SELECT board_id, pos FROM {source} GROUP BY ALL HAVING count(*) = 10),
compacted AS (
    SELECT c.board_id, (c.pos + count(f.pos))::INT AS pos, c.lane, c.kind, c.pos AS old_pos
    FROM ({source} ANTI JOIN complete USING (board_id, pos)) c
    LEFT JOIN complete f ON f.board_id = c.board_id AND f.pos > c.pos
    GROUP BY c.board_id, c.pos, c.lane, c.kind
)"""

COMPACTED_CELLS = f"WITH {_CELLS_CTE}, {_COMPACTED_CTE.format(source='cells')} SELECT * FROM compacted"

BOARD_PROFILE = f"""
WITH {_SAVED_DENSE_CTE},
lanes AS (
    SELECT board_id, lane, count(*) FILTER (occupied) AS n_cells,
           coalesce(20 - min(pos) FILTER (occupied), 0) AS height
    FROM dense GROUP BY ALL
)
SELECT board_id, sum(n_cells)::BIGINT AS n_cells, max(height)::BIGINT AS max_height,
       sum(height)::BIGINT AS total_height, sum(height - n_cells)::BIGINT AS n_holes,
       sum(abs(height - beside))::BIGINT AS bumpiness
FROM (SELECT *, lag(height) OVER (PARTITION BY board_id ORDER BY lane) AS beside FROM lanes)
GROUP BY board_id
"""

OCCUPANCY_HEATMAP = f"""
WITH {_SAVED_DENSE_CTE},
platforms AS (
    SELECT board_id,
           coalesce(nullif(translate(trim(platform, ' '),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ), ''), 'unknown') AS platform
    FROM boards LEFT JOIN players USING (player_id)
)
SELECT platform, pos, lane, count(*) AS n_boards, count(*) FILTER (occupied) AS n_occupied,
       n_occupied / n_boards AS share
FROM dense JOIN platforms USING (board_id)
GROUP BY platform, pos, lane
"""

FREE_RUNS = f"""
WITH {_DENSE_CTE.format(source="cells")},
marked AS (
    SELECT *,
           count(*) FILTER (occupied) OVER (PARTITION BY board_id, pos ORDER BY lane) AS run,
           bool_or(occupied) OVER (PARTITION BY board_id, lane ORDER BY pos) AS roofed
    FROM dense
    QUALIFY bool_or(occupied) OVER (PARTITION BY board_id, pos) AND NOT occupied
)
SELECT board_id, pos, min(lane) AS first_lane, count(*)::INT AS n_lanes,
       NOT bool_or(roofed) AS open_above
FROM marked
GROUP BY board_id, pos, run
"""

_DROPS_CTE = """
drops AS (
    SELECT c.board_id, origin, min(coalesce(b.pos, 20) - c.pos - 1) AS slack
    FROM piece c LEFT JOIN cells b ON b.board_id = c.board_id AND b.lane = c.lane AND b.pos >= c.pos
    GROUP BY c.board_id, origin
    HAVING slack >= 0 AND bool_and(c.lane BETWEEN 0 AND 9)
),
filled AS (
    SELECT board_id, origin, pos + slack AS pos, lane, kind
    FROM piece JOIN drops USING (board_id, origin) WHERE pos + slack >= 0
    UNION ALL
    SELECT board_id, origin, pos, lane, kind FROM cells JOIN drops USING (board_id)
)"""

BEST_DROP_LANE = f"""
WITH {_CELLS_CTE},
piece AS (
    SELECT board_id, kind, origin, i AS pos, origin + j AS lane
    FROM (
        SELECT *, unnest(range(-widest, 10)) AS origin
        FROM (SELECT *, max(j) OVER (PARTITION BY board_id) AS widest
              FROM {COVERED_CELLS_SUBQUERY.format(source="boards")})
    )
), {_DROPS_CTE},
options AS (
    SELECT board_id, origin, slack, count(pos) AS n_complete
    FROM drops
    LEFT JOIN (SELECT board_id, origin, pos FROM filled GROUP BY ALL HAVING count(*) = 10)
        USING (board_id, origin)
    GROUP BY ALL
)
SELECT board_id, count(*) OVER (PARTITION BY board_id) AS n_options,
       origin::INT AS best_lane, slack AS landing_pos, n_complete
FROM options
QUALIFY row_number() OVER (PARTITION BY board_id ORDER BY n_complete DESC, slack DESC, origin) = 1
"""

_SETTLED_CTE = f"""{_CELLS_CTE},
piece AS (SELECT *, 0 AS origin FROM {COVERED_CELLS_SUBQUERY.format(source="boards")}),
{_DROPS_CTE}, {_COMPACTED_CTE.format(source="filled")}"""

SETTLED_CELLS = (
    f"WITH {_SETTLED_CTE} SELECT board_id, pos, lane::INT AS lane, kind FROM compacted"
)

SETTLED_BOARDS = f"""
WITH {_SETTLED_CTE},
entering AS (
    SELECT kind, shape, 0 AS pos, 5 - coalesce(len(shape[1]), 0) // 2 AS lane FROM piece_kinds
),
can_enter AS (
    SELECT b.board_id
    FROM boards b
    JOIN {COVERED_CELLS_SUBQUERY.format(source="entering")} n ON n.kind = b.next_kind
    LEFT JOIN compacted c ON c.board_id = b.board_id AND c.pos = n.pos AND c.lane = n.lane
    GROUP BY b.board_id
    HAVING bool_and(c.kind IS NULL AND n.pos < 20 AND n.lane BETWEEN 0 AND 9)
),
results AS (
    SELECT b.board_id,
           pos + slack AS landing_pos,
           (SELECT count(*) FROM complete f WHERE f.board_id = b.board_id) AS cleared,
           (SELECT coalesce(string_agg(c.pos * 10 + c.lane, ',' ORDER BY c.pos, c.lane), '')
            FROM compacted c WHERE c.board_id = b.board_id) AS cells,
           CASE WHEN next_kind IN (SELECT kind FROM piece_kinds)
                THEN b.board_id NOT IN (SELECT board_id FROM can_enter) END AS game_over
    FROM boards b JOIN drops USING (board_id)
)
SELECT board_id, landing_pos, cleared,
       score + (lines_total // 10 + 1) * if(cleared > 4, 0, [0, 100, 300, 500, 800][cleared + 1])
           AS new_score,
       lines_total + cleared AS new_lines_total, cells, game_over
FROM boards LEFT JOIN results USING (board_id)
"""

ROTATION_KICKS = f"""
WITH {_CELLS_CTE},
pieces AS (
    SELECT *, len(shape) AS height, list_max([len(line) FOR line IN shape]) AS width FROM boards
),
turned AS (
    SELECT board_id, pos - i + j AS pos, lane - j + height - 1 - i AS lane,
           unnest([0, -1, 1, -2, 2]) AS shift
    FROM {COVERED_CELLS_SUBQUERY.format(source="pieces")}
),
blocked AS (
    SELECT t.board_id, list(shift) AS shifts
    FROM turned t
    LEFT JOIN cells b ON b.board_id = t.board_id AND b.pos = t.pos AND b.lane = t.lane + shift
    WHERE b.kind IS NOT NULL OR t.pos > 19 OR t.lane + shift NOT BETWEEN 0 AND 9
    GROUP BY t.board_id
),
kicks AS (
    SELECT *, [s FOR s IN [0, -1, 1, -2, 2] IF s NOT IN coalesce(shifts, [])][1] AS lane_shift,
           [[coalesce(shape[height - i][j + 1], 0) FOR i IN range(height)]
            FOR j IN range(coalesce(width, 0))] AS turned_shape
    FROM pieces LEFT JOIN blocked USING (board_id)
)
SELECT board_id, lane_shift, lane::BIGINT + coalesce(lane_shift, 0) AS lane,
       CASE WHEN lane_shift IS NULL THEN 'blocked' WHEN lane_shift = 0 THEN 'turned'
            ELSE 'kicked' END AS outcome,
       lower(replace(if(lane_shift IS NULL, shape, turned_shape)::VARCHAR, ' ', '')) AS shape
FROM kicks
"""
