"""Evaluate each recorded move against the board state before the move."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.boards.rebuild import MOVE_ORDER, replay_moves
from playledger.functions import bits
from playledger.functions.grid import (
    BOARD,
    covered_cells,
    translate_cells,
    add_piece,
    all_rotations,
)
from playledger.operators.records import lookup_default
from playledger.operators.slots import piece_cells
from playledger.plans.skew import repartition_for_parallelism
from playledger.plans.timeline import Timeline, total
from playledger.sources.scratch import materialize, scratch_folder
from playledger.sources.store import Store, Version
from playledger.sources.tables import PIECE_KINDS, PIECE_LOCKS

_PIECE_COLUMNS = ("shape", "pos", "lane")


def floating_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recorded placements that fit but could have fallen ``slack`` rows further.

    The game only locks a piece once it cannot fall, so these suggest a tampered recording. An
    earlier rejected move can cause false positives, so ``n_refused_before`` is included.
    """
    moves = replay_moves(
        PIECE_LOCKS.load(spark, data_dir), ["player_id", *_PIECE_COLUMNS], traced=True
    )
    is_rejected = F.col("outcome") < 0
    slack = F.when(
        ~is_rejected, BOARD.slack(piece_cells(), F.col("state_before"))
    ).alias("slack")
    checked_df = moves.select(
        "lock_id", "recording_id", "player_id", "move_no", slack, "outcome"
    )
    flagged_df = materialize(checked_df.where(is_rejected | (F.col("slack") > 0)))
    timeline = Timeline.of(flagged_df, ["recording_id"], MOVE_ORDER, repeats="absent")
    return (
        timeline.scan(n_refused_before=total(is_rejected))
        .rows.where(~is_rejected)
        .drop("outcome")
    )


def _candidate_placements(kinds: DataFrame) -> DataFrame:
    """List, per piece kind, every rotation and lane that fits an empty board at position 0."""
    width = F.array_size(F.get("shape", 0))
    is_rectangular = F.forall("shape", lambda row: F.array_size(row) == width)
    outline, cells = F.col("outline"), F.col("cells")
    return (
        kinds.where(is_rectangular)
        .select(
            "kind",
            F.explode(F.array_distinct(all_rotations(F.col("shape")))).alias("shape"),
        )
        .withColumn("outline", covered_cells(F.col("shape"), F.lit(0), F.lit(0)))
        .withColumn("edge", F.explode(BOARD.lane_numbers()))
        .withColumn(
            "cells",
            translate_cells(outline, right=F.col("edge") - F.array_min("outline.lane")),
        )
        .where(BOARD.holds(cells, BOARD.empty()))
        .groupBy("kind")
        .agg(
            F.collect_list(
                F.struct(cells, add_piece(BOARD.empty(), cells).alias("masks"))
            )
        )
        .toDF("kind", "options")
    )


def _with_placement_metrics(
    df: DataFrame, masks: list[Column], cleared_col: str, holes_col: str
) -> DataFrame:
    """Add the number of full rows in the lane ``masks`` and of holes left after clearing them."""
    lane_cols = [f"_lane_{i}" for i in range(len(masks))]
    lanes = [F.col(name) for name in lane_cols]
    all_rows_mask = (1 << BOARD.n_pos) - 1

    def count_holes(lane: Column) -> Column:
        remaining = bits.without(lane, F.col("_full"))
        return F.bit_count(
            bits.without((-remaining).bitwiseAND(all_rows_mask), lane)
        ).cast("long")

    return (
        df.withColumns(dict(zip(lane_cols, masks)))
        .withColumn("_full", reduce(lambda acc, lane: acc.bitwiseAND(lane), lanes))
        .withColumn(cleared_col, F.bit_count("_full").cast("long"))
        .withColumn(holes_col, reduce(add, map(count_holes, lanes)))
        .drop(*lane_cols, "_full")
    )


def review_moves(locks: DataFrame, kinds: DataFrame) -> DataFrame:
    """Compare each valid move with the straight drops available for the same piece kind.

    An option is better if it clears more rows, or clears as many and leaves fewer holes. Moves
    are repartitioned evenly after the replay, and their options are never shuffled.
    """
    board = F.col("state_before")
    lane_numbers = range(BOARD.n_lanes)
    moves = (
        repartition_for_parallelism(
            replay_moves(locks, ["kind", *_PIECE_COLUMNS], traced=True), "lock_id"
        )
        .withColumn("piece", piece_cells())
        .where((F.col("outcome") >= 0) & (F.size("piece") > 0))
        .withColumn("after", add_piece(board, F.col("piece")))
    )
    moves = _with_placement_metrics(
        moves, [F.col("after")[n] for n in lane_numbers], "cleared", "n_holes"
    )

    def get_collision_mask(cell: Column) -> Column:
        occupied = F.get(board, cell.lane.cast("int")).bitwiseOR(1 << BOARD.n_pos)
        return bits.shift_right(occupied, cell.pos)

    def simulate_drop(option: Column) -> Column:
        distance = (
            bits.lowest_set_bit(
                bits.union(F.transform(option.cells, get_collision_mask))
            )
            - 1
        )
        return F.when(distance >= 0, F.struct(option.masks, distance.alias("drop")))

    joined_df = lookup_default(
        moves, materialize(_candidate_placements(kinds)), ["kind"], {}
    )
    group_cols = "lock_id", "recording_id", "cleared", "n_holes"
    drops = F.inline_outer(
        F.array_compact(F.transform("options", simulate_drop))
    ).alias("masks", "drop")
    landed_masks = (
        bits.shift_left(F.col("masks")[n], F.col("drop")) for n in lane_numbers
    )
    board_after = [board[n].bitwiseOR(mask) for n, mask in enumerate(landed_masks)]
    options = _with_placement_metrics(
        joined_df.select(*group_cols, board, drops), board_after, "rows", "holes"
    )
    rows, cleared = F.col("rows"), F.col("cleared")
    is_better = (rows > cleared) | (
        (rows == cleared) & (F.col("holes") < F.col("n_holes"))
    )
    return options.groupBy(*group_cols).agg(
        F.count(rows).alias("n_options"),
        F.max(rows).alias("best_cleared"),
        F.count_if(is_better).alias("n_better"),
    )


def run_move_review(
    spark: SparkSession, locks: str, kinds: str, output: str
) -> Version:
    """Review every recorded move for missed clears and avoidable holes, and publish ``moves``."""
    with Store(spark, output).publish() as version:
        tables = PIECE_LOCKS.read(spark, locks), PIECE_KINDS.read(spark, kinds)
        version.write("moves", review_moves(*tables))
    return version


def reviewed_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of cleared rows, remaining holes and better drops for each move."""
    input_paths = PIECE_LOCKS.path(data_dir), PIECE_KINDS.path(data_dir)
    return run_move_review(
        spark, *input_paths, scratch_folder(spark, "move-review")
    ).read("moves")
