"""Rebuild recorded games by replaying their piece placements.

A placement's validity depends on all earlier placements, so this is an ordered fold.
Spark computes the pieces' cells, deduplicates, sorts and scores. The fold's only state is
the boards. A batch of boards is a matrix of packed lanes, updated with one vectorized step per
move. A recording that runs longer than the rest uses an integer bitboard with one bit per cell.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import settings
from playledger.functions import bits
from playledger.functions.grid import BOARD
from playledger.operators.sequences import holds, tiered_earnings
from playledger.operators.slots import explode_matrix_outer
from playledger.plans.fold import StateMachine, fold
from playledger.plans.timeline import Timeline
from playledger.sources.scratch import scratch_folder, staged
from playledger.sources.store import Store, Version
from playledger.sources.tables import PIECE_LOCKS

MOVE_ORDER = ("move_no", "lock_id")

# A move's outcome is the number of rows it cleared, or one of these rejection codes.
_OUTSIDE, _OVERLAP = -1, -2

# Each lane occupies contiguous bits of the bitboard, and each word holds a few whole lanes.
_HEIGHT = BOARD.n_pos
_LANE_STARTS = range(0, BOARD.n_lanes * _HEIGHT, _HEIGHT)
_LANE_MASK = (1 << _HEIGHT) - 1
_TOP_ROW_MASK = sum(1 << start for start in _LANE_STARTS)
_WORD_BITS = 62 // _HEIGHT * _HEIGHT
_WORD_COLUMNS = [f"word_{start}" for start in range(0, _LANE_STARTS.stop, _WORD_BITS)]
_WORD_OF_LANE, _START_IN_WORD = np.divmod(_LANE_STARTS, _WORD_BITS)

# A recording's slices run sequentially, so larger slices mean fewer Spark jobs.
_SLICE_FACTOR = 20


def _place_piece(board: int, outside: bool, *words: int) -> tuple[int, int]:
    if outside:
        return board, _OUTSIDE
    piece = 0
    for word in reversed(words):
        piece = piece << _WORD_BITS | word
    if board & piece:
        return board, _OVERLAP
    board, full_rows = board | piece, _LANE_MASK
    for start in _LANE_STARTS:
        full_rows &= board >> start
    n_cleared = full_rows.bit_count()
    while full_rows:
        row_bit = full_rows & -full_rows
        cells_above = board & _TOP_ROW_MASK * (row_bit - 1)
        board = board - _TOP_ROW_MASK * row_bit - cells_above | cells_above << 1
        full_rows -= row_bit
    return board, n_cleared


def _place_pieces_batch(
    boards: np.ndarray, outside: np.ndarray, *words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pieces = np.column_stack(words)[:, _WORD_OF_LANE] >> _START_IN_WORD & _LANE_MASK
    outcomes = np.where(outside, _OUTSIDE, _OVERLAP * (boards & pieces).any(axis=1))
    boards = boards | pieces * (outcomes == 0)[:, None]
    full_rows = np.bitwise_and.reduce(boards, axis=1)
    while len(board_indices := np.flatnonzero(full_rows)):
        row_bit = (full_rows & -full_rows)[board_indices, None]
        cells_above = boards[board_indices] & row_bit - 1
        boards[board_indices] = (
            boards[board_indices] - row_bit - cells_above | cells_above << 1
        )
        outcomes[board_indices] += 1
        full_rows &= full_rows - 1
    return boards, outcomes


PLACEMENT = StateMachine(
    _place_piece,
    ["outside", *_WORD_COLUMNS],
    load=lambda lanes: sum(lane << start for lane, start in zip(lanes, _LANE_STARTS)),
    dump=lambda board: [board >> start & _LANE_MASK for start in _LANE_STARTS],
    step_all=_place_pieces_batch,
)


def _encode_moves(moves: DataFrame) -> DataFrame:
    """Add the input columns for `_place_piece` to each move, without a shuffle."""
    pos, lane = F.col("cell_pos"), F.col("cell_lane")

    def encode_word(index: int) -> Column:
        bit = F.when(
            BOARD.contains(pos, lane), lane * _HEIGHT + pos - index * _WORD_BITS
        )
        return F.bit_or(
            F.when(bit.between(0, _WORD_BITS - 1), bits.single_bit_mask(bit)).otherwise(
                0
            )
        )

    return (
        explode_matrix_outer(moves)
        .groupBy(*moves.columns)
        .agg(
            F.bool_or(holds(BOARD.is_outside(pos, lane))).alias("outside"),
            *(
                encode_word(index).alias(name)
                for index, name in enumerate(_WORD_COLUMNS)
            ),
        )
    )


def replay_moves(
    locks: DataFrame, extra_cols: Sequence[str] = (), traced: bool = False
) -> DataFrame:
    """Return each distinct move with its ``outcome``, plus ``final_state`` on a recording's last move.

    Board states are packed lanes. If ``traced``, ``state_before`` holds the board before each move.
    """
    required_cols = ["recording_id", *MOVE_ORDER, "shape", "pos", "lane"]
    moves_df = locks.select(*dict.fromkeys([*required_cols, *extra_cols]))
    slice_rows = _SLICE_FACTOR * settings.slice_rows(locks.sparkSession)
    timeline = Timeline.of(
        moves_df, ["recording_id"], MOVE_ORDER, slice_rows=slice_rows
    )
    state_machine = replace(PLACEMENT, traced=traced)
    return fold(
        timeline.transform(_encode_moves),
        state_machine,
        BOARD.empty(),
        [*MOVE_ORDER, *extra_cols],
    )


def _final_boards(moves: DataFrame) -> DataFrame:
    outcome = F.col("outcome")
    line_clears = Timeline.of(
        moves.where(outcome > 0), ["recording_id"], MOVE_ORDER, repeats="absent"
    )
    scores_df = (
        tiered_earnings(line_clears, outcome)
        .rows.groupBy("recording_id")
        .agg(F.sum("units").alias("total_units"), F.sum("earned").alias("points"))
    )
    summary_df = moves.groupBy("recording_id").agg(
        F.count("*").alias("n_locks"),
        F.count_if(outcome < 0).alias("n_refused"),
        F.min(F.when(outcome < 0, F.struct(*MOVE_ORDER))).lock_id.alias(
            "first_refused_id"
        ),
        F.max("final_state").alias("final_state"),
    )
    cells = BOARD.cell_numbers(F.col("final_state"))
    return (
        summary_df.join(scores_df, "recording_id", "left")
        .fillna({"total_units": 0, "points": 0})
        .withColumn("cells", F.array_join(cells.cast("array<string>"), ","))
        .drop("final_state")
    )


def run_board_rebuild(spark: SparkSession, locks: str, output: str) -> Version:
    """Replay every recording from an empty board.

    Publishes ``boards``, with each recording's final cells and score, and ``refused``, with
    each invalid placement and its rejection reason.
    """
    replayed_df = replay_moves(PIECE_LOCKS.read(spark, locks))
    reason = (
        F.when(F.col("outcome") == _OUTSIDE, "outside")
        .otherwise("overlap")
        .alias("reason")
    )
    with staged(replayed_df) as moves_df, Store(spark, output).publish() as version:
        version.write("boards", _final_boards(moves_df))
        rejected_df = moves_df.where(F.col("outcome") < 0)
        version.write(
            "refused", rejected_df.select("recording_id", *MOVE_ORDER, reason)
        )
    return version


def rebuilt_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's final cells, score and number of rejected placements."""
    output = scratch_folder(spark, "rebuilt")
    return run_board_rebuild(spark, PIECE_LOCKS.path(data_dir), output).read("boards")
