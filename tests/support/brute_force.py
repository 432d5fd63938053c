"""Brute-force reference implementations of the folds and searches, using Python lists and sets."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta
from math import isfinite

from playledger.sources import tables as t
from tests.support.files import read_rows

Cell = tuple[int, int]

GRID = {(pos, lane) for pos in range(20) for lane in range(10)}
POINTS = {1: 100, 2: 300, 3: 500, 4: 800}
SHIFTS = (0, -1, 1, -2, 2)
TIMER_RESETS = ("start", "restart", "soft_drop", "hard_drop")


def group_and_sort(
    rows: Iterable[dict], key: str, *order_by: str
) -> Iterable[tuple[int, list[dict]]]:
    deduplicated = {tuple(row[column] for column in order_by): row for row in rows}
    rows_by_key = defaultdict(list)
    for sort_key in sorted(deduplicated):
        rows_by_key[deduplicated[sort_key][key]].append(deduplicated[sort_key])
    return rows_by_key.items()


def covered_cells(shape: list | None, pos: int, lane: int) -> set[Cell]:
    rows = enumerate(shape or [])
    return {
        (pos + i, lane + j)
        for i, row in rows
        for j, value in enumerate(row or [])
        if value
    }


def fits(cells: set[Cell], occupied: set[Cell]) -> bool:
    return cells.isdisjoint(occupied) and all(
        pos < 20 and 0 <= lane < 10 for pos, lane in cells
    )


def read_saved_cells(data_dir: str) -> dict[int, set[Cell]]:
    cells_by_board = defaultdict(set)
    for cell in read_rows(data_dir, t.BOARD_CELLS):
        cells_by_board[cell["board_id"]] |= {(cell["pos"], cell["lane"])} & GRID
    return cells_by_board


def find_reachable(
    start: Cell, offsets: list[Cell], is_allowed: Callable[[Cell], bool]
) -> set[Cell]:
    visited, frontier = set(), {start}
    while frontier := set(filter(is_allowed, frontier - visited)):
        visited |= frontier
        frontier = {
            (pos + down, lane + right)
            for pos, lane in frontier
            for down, right in offsets
        }
    return visited


def _balance(deltas: list[int], balance: int, max_balance: int) -> dict:
    n_applied = 0
    for delta in deltas:
        if 0 <= balance + delta <= max_balance:
            balance = balance + delta
            n_applied = n_applied + 1
    return {
        "balance": balance,
        "n_applied": n_applied,
        "n_refused": len(deltas) - n_applied,
    }


def _read_player_events(data_dir: str, delay: timedelta = timedelta.max):
    events = (
        e
        for e in read_rows(data_dir, t.GAME_EVENTS)
        if e["received_at"] - e["ts"] <= delay
    )
    return group_and_sort(events, "player_id", "ts", "event_id")


def sideways_balance(data_dir: str) -> Iterator[dict]:
    offsets = {"left": -1, "right": 1}
    for player_id, events in _read_player_events(data_dir):
        deltas = [
            offsets[event["event_type"]]
            for event in events
            if event["event_type"] in offsets
        ]
        yield {"player_id": player_id, **_balance(deltas, 4, 9)}


def stock_balance(data_dir: str) -> Iterator[dict]:
    movements_by_part = defaultdict(list)
    for row in read_rows(data_dir, t.LINEITEM):
        part_key = row["l_partkey"]
        ship_date = row["l_shipdate"]
        qty = row["l_quantity"]
        if (
            None not in (part_key, ship_date, qty)
            and isfinite(qty)
            and qty > 0
            and qty == int(qty)
        ):
            line_number = (
                float("inf") if row["l_linenumber"] is None else row["l_linenumber"]
            )
            delta = int(qty) if row["l_returnflag"] == "R" else -int(qty)
            movements_by_part[part_key].append(
                (ship_date, row["l_orderkey"], line_number, delta)
            )
    for part_key, movements in movements_by_part.items():
        yield {
            "l_partkey": part_key,
            **_balance([delta for *_, delta in sorted(movements)], 100, 200),
        }


def gravity_ticks(data_dir: str) -> Iterator[dict]:
    for player_id, events in _read_player_events(data_dir):
        elapsed_ms = n_triggers = 0
        for event in events:
            elapsed_ms += max(event["dt_ms"] or 0, 0)
            if event["event_type"] in TIMER_RESETS:
                elapsed_ms = 0
            if elapsed_ms >= 800:
                elapsed_ms, n_triggers = 0, n_triggers + 1
        yield {"player_id": player_id, "n_triggers": n_triggers, "residual": elapsed_ms}


def live_gravity_ticks(data_dir: str) -> Iterator[dict]:
    for player_id, events in _read_player_events(data_dir, delay=timedelta(hours=1)):
        elapsed_ms = 0
        total_cleared = 0
        is_game_over = False
        for event in events:
            event_type = event["event_type"]
            if event_type in ("start", "restart"):
                total_cleared, is_game_over = 0, False
            is_game_over = is_game_over or event_type in ("game_over", "quit")
            elapsed_ms = (
                0
                if event_type in TIMER_RESETS
                else elapsed_ms + max(event["dt_ms"] or 0, 0)
            )
            total_cleared += (
                max(event["cleared"] or 0, 0) if event_type == "lock" else 0
            )
            interval_ms = max(100, 800 - 70 * (total_cleared // 10))
            if elapsed_ms >= interval_ms and not is_game_over:
                ids = {"event_id": event["event_id"], "player_id": player_id}
                yield {**ids, "elapsed_ms": elapsed_ms, "interval_ms": interval_ms}
                elapsed_ms = 0


def _place_piece(piece: set[Cell], board: set[Cell]) -> tuple[set[Cell], int]:
    occupied = board | (piece & GRID)
    full_rows = [
        pos for pos, n in Counter(pos for pos, _ in occupied).items() if n == 10
    ]
    remaining = ((pos, lane) for pos, lane in occupied if pos not in full_rows)
    return {
        (pos + sum(row > pos for row in full_rows), lane) for pos, lane in remaining
    }, len(full_rows)


def _replay(locks: list[dict]) -> Iterator[tuple[dict, set[Cell], int | None]]:
    """Yield each lock, the resulting board and the number of rows cleared (None if rejected)."""
    board = set()
    for lock in locks:
        piece = covered_cells(lock["shape"], lock["pos"], lock["lane"])
        board, n_cleared = (
            _place_piece(piece, board) if fits(piece, board) else (board, None)
        )
        yield lock, board, n_cleared


def _read_recordings(data_dir: str):
    return group_and_sort(
        read_rows(data_dir, t.PIECE_LOCKS), "recording_id", "move_no", "lock_id"
    )


def rebuilt_boards(data_dir: str) -> Iterator[dict]:
    for recording_id, locks in _read_recordings(data_dir):
        moves = list(_replay(locks))
        rejected_ids = [
            lock["lock_id"] for lock, _, n_cleared in moves if n_cleared is None
        ]
        total_cleared = points = 0
        for _, _, n_cleared in moves:
            points += POINTS.get(n_cleared, 0) * (total_cleared // 10 + 1)
            total_cleared += n_cleared or 0
        yield {
            "recording_id": recording_id,
            "n_locks": len(locks),
            "n_refused": len(rejected_ids),
            "first_refused_id": next(iter(rejected_ids), None),
            "total_units": total_cleared,
            "points": points,
            "cells": ",".join(
                str(pos * 10 + lane) for pos, lane in sorted(moves[-1][1])
            ),
        }


def claim_outcomes(data_dir: str) -> Iterator[dict]:
    cells_by_board = read_saved_cells(data_dir)
    all_claims = read_rows(data_dir, t.PIECE_CLAIMS)
    for board_id, claims in group_and_sort(all_claims, "board_id", "ts", "claim_id"):
        granted_cells = set()
        for claim in claims:
            piece = covered_cells(claim["shape"], claim["pos"], claim["lane"])
            if not fits(piece, cells_by_board[board_id]):
                outcome = "unfit"
            elif piece & granted_cells:
                outcome = "lost"
            else:
                outcome = "granted"
                granted_cells = granted_cells | (piece & GRID)
            yield {
                "claim_id": claim["claim_id"],
                "board_id": board_id,
                "outcome": outcome,
            }


def sealed_cavities(data_dir: str) -> Iterator[dict]:
    for board_id, occupied in read_saved_cells(data_dir).items():
        unvisited = GRID - occupied
        while unvisited:
            pos, lane = min(unvisited)
            region = find_reachable(
                (pos, lane), [(0, 1), (0, -1), (1, 0), (-1, 0)], unvisited.__contains__
            )
            unvisited -= region
            if pos > 0:
                extent = {"n_cells": len(region), "max_pos": max(region)[0]}
                yield {"board_id": board_id, "first_cell": pos * 10 + lane, **extent}


def _landing_positions(
    shape: list | None, start: Cell, occupied: set[Cell]
) -> list[Cell]:
    def is_valid_position(origin: Cell) -> bool:
        piece = covered_cells(shape, *origin)
        return bool(piece) and fits(piece, occupied)

    reachable = find_reachable(start, [(0, 1), (0, -1), (1, 0)], is_valid_position)
    return [(pos, lane) for pos, lane in reachable if (pos + 1, lane) not in reachable]


def reachable_landings(data_dir: str) -> Iterator[dict]:
    cells_by_board = read_saved_cells(data_dir)
    for board in read_rows(data_dir, t.BOARDS):
        # Every shape is under 100 rows tall, so clamping the start row does not affect the result.
        start = max(board["pos"], -100), board["lane"]
        for pos, lane in _landing_positions(
            board["shape"], start, cells_by_board[board["board_id"]]
        ):
            yield {
                "board_id": board["board_id"],
                "landing_pos": pos,
                "landing_lane": lane,
            }


def _hard_drop(piece: set[Cell], board: set[Cell]) -> set[Cell]:
    shifted = {(pos + 1, lane) for pos, lane in piece}
    return _hard_drop(shifted, board) if fits(shifted, board) else piece


def _moves_with_boards(data_dir: str) -> Iterator[tuple[dict, set[Cell], int]]:
    """Yield each accepted, non-empty lock with the preceding board and running rejection count."""
    for _, locks in _read_recordings(data_dir):
        previous_board, n_rejected = set(), 0
        for lock, board, n_cleared in _replay(locks):
            if n_cleared is not None and covered_cells(lock["shape"], 0, 0):
                yield lock, previous_board, n_rejected
            previous_board = board
            n_rejected = n_rejected + (n_cleared is None)


def floating_placements(data_dir: str) -> Iterator[dict]:
    for lock, board, n_rejected in _moves_with_boards(data_dir):
        landing = _hard_drop(
            covered_cells(lock["shape"], max(lock["pos"], -100), lock["lane"]), board
        )
        if (
            drop_distance := min(landing)[0]
            - min(covered_cells(lock["shape"], lock["pos"], 0))[0]
        ):
            ids = {
                name: lock[name]
                for name in ("lock_id", "recording_id", "player_id", "move_no")
            }
            yield {**ids, "slack": drop_distance, "n_refused_before": n_rejected}


def _rotate(shape) -> tuple:
    return tuple(zip(*(row or () for row in reversed(shape))))


def _score_placement(piece: set[Cell], board: set[Cell]) -> tuple[int, int]:
    next_board, n_cleared = _place_piece(piece, board)
    top_pos_by_lane = {lane: pos for pos, lane in sorted(next_board, reverse=True)}
    return n_cleared, -sum(
        pos > top_pos_by_lane.get(lane, 20) for pos, lane in GRID - next_board
    )


def reviewed_moves(data_dir: str) -> Iterator[dict]:
    rotations = defaultdict(set)
    for kind in read_rows(data_dir, t.PIECE_KINDS):
        shape = kind["shape"]
        rotations[kind["kind"]] = {shape := _rotate(shape) for _ in range(4)}
    for lock, board, _ in _moves_with_boards(data_dir):
        candidates = (
            covered_cells(s, 0, lane)
            for s in rotations[lock["kind"]]
            for lane in range(-4, 10)
        )
        scores = [
            _score_placement(_hard_drop(piece, board), board)
            for piece in candidates
            if fits(piece, board)
        ]
        played_score = _score_placement(
            covered_cells(lock["shape"], lock["pos"], lock["lane"]), board
        )
        yield {
            "lock_id": lock["lock_id"],
            "recording_id": lock["recording_id"],
            "cleared": played_score[0],
            "n_holes": -played_score[1],
            "n_options": len(scores),
            "best_cleared": max(scores)[0] if scores else None,
            "n_better": sum(score > played_score for score in scores),
        }


def _landings(
    start: tuple, board: set[Cell], n_skipped: int
) -> dict[tuple[Cell, ...], int]:
    """Return the minimum number of moves to each landing, using breadth-first search.

    Paths that step below the start row before the hard drop cost ``n_skipped`` extra moves.
    """

    def is_valid_state(state: tuple) -> bool:
        return bool(covered_cells(*state)) and fits(covered_cells(*state), board)

    landings = {}
    visited = set()
    frontier = set(filter(is_valid_state, [start]))
    n_moves = 0
    while frontier:
        visited, successors = visited | frontier, set()
        for shape, pos, lane in frontier:
            landing = tuple(sorted(_hard_drop(covered_cells(shape, pos, lane), board)))
            cost = n_moves + n_skipped * (pos > start[1])
            landings[landing] = min(cost, landings.get(landing, cost))
            kicks = [(_rotate(shape), pos, lane + kick) for kick in (0, -1, 1, -2, 2)]
            steps = [
                (shape, pos, lane - 1),
                (shape, pos, lane + 1),
                (shape, pos + 1, lane),
            ]
            successors |= {
                *filter(is_valid_state, steps),
                *list(filter(is_valid_state, kicks))[:1],
            }
        frontier = successors - visited
        n_moves = n_moves + 1
    return landings


def move_advice(data_dir: str) -> Iterator[dict]:
    cells_by_board = read_saved_cells(data_dir)
    for snapshot in read_rows(data_dir, t.BOARDS):
        board, pos = cells_by_board[snapshot["board_id"]], max(snapshot["pos"], -100)
        shape = tuple(tuple(row or ()) for row in snapshot["shape"] or ())
        landings = _landings(
            (shape, pos, snapshot["lane"]), board, pos - snapshot["pos"]
        )
        sort_keys = [
            (-_place_piece(set(cells), board)[1], -sum(p for p, _ in cells), cells)
            for cells in landings
        ]
        for neg_cleared, _, best_landing in sorted(sort_keys)[:1]:
            yield {
                "board_id": snapshot["board_id"],
                "n_landings": len(landings),
                "n_complete": -neg_cleared,
                "cells": ",".join(str(pos * 10 + lane) for pos, lane in best_landing),
                "n_moves": landings[best_landing],
            }


def achievable_scores(n_totals: int) -> list[int]:
    """Return a bitset per total of cleared rows, with bit i set if score 100 * i is achievable."""
    bitsets = [1, *[0] * (n_totals + 3)]
    for total in range(n_totals):
        for n_cleared, points in POINTS.items():
            bitsets[total + n_cleared] |= bitsets[total] << points // 100 * (
                total // 10 + 1
            )
    return bitsets[:n_totals]


def score_verdict(score: int, score_bitset: int) -> str:
    if score < 100 * ((score_bitset & -score_bitset).bit_length() - 1):
        return "too_low"
    if score > 100 * (score_bitset.bit_length() - 1):
        return "too_high"
    if score % 100:
        return "off_step"
    return "plausible" if score_bitset >> score // 100 & 1 else "in_a_gap"


def saved_score_audit(data_dir: str) -> Iterator[dict]:
    score_bitsets = achievable_scores(2000)
    for board in read_rows(data_dir, t.BOARDS):
        record = {
            name: board[name]
            for name in ("board_id", "player_id", "score", "lines_total")
        }
        # Lower bound: clearing n rows scores more than 5 * n**2, even one row at a time.
        is_below_bound = board["score"] < 5 * board["lines_total"] ** 2
        score_bitset = None if is_below_bound else score_bitsets[board["lines_total"]]
        yield record | {
            "verdict": (
                score_verdict(board["score"], score_bitset)
                if score_bitset
                else "too_low"
            )
        }


def _read_on_time_rows(data_dir: str, table: t.Table) -> list[dict]:
    rows = read_rows(data_dir, table)
    return [row for row in rows if row["received_at"] - row["ts"] <= timedelta(hours=1)]


def live_scores(data_dir: str) -> Iterator[dict]:
    for player_id, events in _read_player_events(data_dir, delay=timedelta(hours=1)):
        game_no = 0
        total_cleared = 0
        points = 0
        is_game_over = False
        for event in events:
            if event["event_type"] in ("start", "restart"):
                game_no = game_no + 1
                total_cleared = 0
                points = 0
                is_game_over = False
            is_game_over = is_game_over or event["event_type"] in ("game_over", "quit")
            if event["event_type"] == "lock" and not is_game_over:
                n_cleared = max(event["cleared"] or 0, 0)
                points += POINTS.get(n_cleared, 0) * (total_cleared // 10 + 1)
                total_cleared += n_cleared
                yield {
                    "event_id": event["event_id"],
                    "player_id": player_id,
                    "game_no": game_no,
                    "total_units": total_cleared,
                    "points": points,
                    "tier": total_cleared // 10 + 1,
                    "interval_ms": max(100, 800 - 70 * (total_cleared // 10)),
                }


def live_invalidations(data_dir: str) -> Iterator[dict]:
    writes = {
        write["write_id"]: write
        for write in _read_on_time_rows(data_dir, t.CELL_WRITES)
    }
    for claim_id, claim in {
        c["claim_id"]: c for c in _read_on_time_rows(data_dir, t.PIECE_CLAIMS)
    }.items():
        claimed_cells = (
            covered_cells(claim["shape"], claim["pos"], claim["lane"]) & GRID
        )
        hit_times = [
            write["ts"]
            for write in writes.values()
            if write["board_id"] == claim["board_id"] and write["kind"] is not None
            if (write["pos"], write["lane"]) in claimed_cells
            if timedelta() < write["ts"] - claim["ts"] <= timedelta(seconds=60)
        ]
        yield {
            "claim_id": claim_id,
            "n_hits": len(hit_times),
            "first_hit_at": min(hit_times, default=None),
        }


def live_allocations(data_dir: str) -> Iterator[dict]:
    cells_by_board = read_saved_cells(data_dir)
    rows = [
        w | {"asks": False, "id": w["write_id"]}
        for w in _read_on_time_rows(data_dir, t.CELL_WRITES)
    ]
    rows += [
        c | {"asks": True, "id": c["claim_id"]}
        for c in _read_on_time_rows(data_dir, t.PIECE_CLAIMS)
    ]
    for board_id, sorted_rows in group_and_sort(rows, "board_id", "ts", "asks", "id"):
        occupied = cells_by_board[board_id]
        for row in sorted_rows:
            if not row["asks"]:
                cell = {(row["pos"], row["lane"])} & GRID
                occupied = occupied - cell if row["kind"] is None else occupied | cell
                continue
            candidates = {
                s: covered_cells(row["shape"], row["pos"], row["lane"] + s)
                for s in SHIFTS
            }
            shift = next(
                (s for s, cells in candidates.items() if fits(cells, occupied)), None
            )
            occupied = occupied | candidates.get(shift, set()) & GRID
            allocation = {"lane_shift": shift, "n_occupied": len(occupied)}
            yield {"claim_id": row["id"], "board_id": board_id, **allocation}
