"""Complete the in-progress move on each saved board."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.grid import (
    BOARD,
    covered_cells,
    full_rows,
    translate_cells,
    add_piece,
)
from playledger.functions.tiers import GAME_SCORING_SCHEME
from playledger.operators import slots
from playledger.operators.records import lookup_default
from playledger.sources.scratch import cached, scratch_folder
from playledger.sources.store import Store, Version
from playledger.sources.tables import BOARD_CELLS, BOARDS, PIECE_KINDS

_SCORE_COLUMNS = (
    "board_id",
    "landing_pos",
    "cleared",
    "new_score",
    "new_lines_total",
    "cells",
    "game_over",
)


def _spawn_pieces(kinds: DataFrame) -> DataFrame:
    """Return the spawn cells of each piece kind, centred at the top of the board."""
    width = F.coalesce(F.array_size(F.get("shape", 0)), F.lit(0))
    cells = covered_cells(
        F.col("shape"), F.lit(0), BOARD.n_lanes // 2 - F.floor(width / 2)
    )
    return kinds.select(F.col("kind").alias("next_kind"), cells.alias("next_piece"))


def drop_pieces(boards: DataFrame, cells: DataFrame, kinds: DataFrame) -> DataFrame:
    """Drop each board's piece to its ``landed`` cells, clear full rows and update the score.

    The new columns are null for a board whose piece does not fit at its saved position.
    """
    piece = F.col("piece")
    lanes = F.col("lanes")
    slack = F.col("slack")
    filled_lanes = F.col("filled")
    full_mask = F.col("full")
    settled_lanes = F.col("settled")
    joined_df = lookup_default(boards, _spawn_pieces(kinds), ["next_kind"], {})
    settled_df = (
        slots.with_lanes(joined_df, cells, "board_id")
        .withColumn("piece", slots.piece_cells())
        .withColumn(
            "slack", F.when(BOARD.holds(piece, lanes), BOARD.slack(piece, lanes))
        )
        .withColumn(
            "landed", F.when(slack.isNotNull(), translate_cells(piece, down=slack))
        )
        .withColumn("filled", add_piece(lanes, F.col("landed")))
        .withColumn("full", full_rows(filled_lanes))
        .withColumn("settled", BOARD.compacted(filled_lanes, full_mask))
    )
    n_cleared = F.bit_count(full_mask).cast("long")
    next_piece = F.col("next_piece")
    results = {
        "landing_pos": F.col("pos") + slack,
        "cleared": n_cleared,
        "new_score": F.col("score")
        + GAME_SCORING_SCHEME.earned(n_cleared, F.col("lines_total")),
        "new_lines_total": F.col("lines_total") + n_cleared,
        "cells": F.array_join(
            BOARD.cell_numbers(settled_lanes).cast("array<string>"), ","
        ),
        "game_over": F.when(
            next_piece.isNotNull(), ~BOARD.holds(next_piece, settled_lanes)
        ),
    }
    result_cols = (
        F.when(slack.isNotNull(), value).alias(name) for name, value in results.items()
    )
    return settled_df.select(*boards.columns, "landed", *result_cols)


def _settled_cells(dropped_df: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the compacted cells and their kinds for boards whose piece has landed."""
    landed_df = dropped_df.where(F.col("landed").isNotNull())
    new_cells = slots.filter_in_bounds(
        landed_df.select("board_id", F.inline("landed"), "kind")
    ).to(cells.schema)
    compacted_df = slots.evict_and_compact(cells.unionByName(new_cells), "board_id")
    return compacted_df.join(landed_df, "board_id", "left_semi").drop("old_pos")


def run_board_settle(
    spark: SparkSession, boards: str, cells: str, kinds: str, output: str
) -> Version:
    """Drop every saved board's piece, clear and score full rows, and check the next piece fits.

    Publishes ``scores`` and ``cells``, and quarantines ``unfit_boards`` and ``outside_cells``.
    The inputs are never modified, so a rerun cannot settle a board twice.
    """
    boards_df = BOARDS.read(spark, boards)
    cells_df = BOARD_CELLS.read(spark, cells)
    dropped_df = drop_pieces(boards_df, cells_df, PIECE_KINDS.read(spark, kinds))
    invalid_df = dropped_df.where(F.col("landed").isNull()).select(*boards_df.columns)
    with cached(dropped_df), Store(spark, output).publish() as version:
        version.write("scores", dropped_df.select(*_SCORE_COLUMNS))
        version.write("cells", _settled_cells(dropped_df, cells_df))
        version.write("unfit_boards", invalid_df)
        version.write(
            "outside_cells",
            cells_df.where(~BOARD.contains(F.col("pos"), F.col("lane"))),
        )
    return version


def settled_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved board's cells, score and game-over flag after its piece lands."""
    input_paths = (table.path(data_dir) for table in (BOARDS, BOARD_CELLS, PIECE_KINDS))
    return run_board_settle(spark, *input_paths, scratch_folder(spark, "settled")).read(
        "scores"
    )
