"""Reports on saved boards: occupancy, holes, bumpiness and score validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions import bits
from playledger.functions.earnable import score_verdict
from playledger.functions.grid import BOARD
from playledger.functions.text import ascii_lower
from playledger.operators import slots
from playledger.plans.skew import skew_join
from playledger.sources.tables import BOARD_CELLS, BOARDS, PLAYERS


def _load_board_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return BOARDS.load(spark, data_dir).select("board_id")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def dense_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of every saved board, with ``kind`` set to "." for empty cells."""
    cells = BOARD_CELLS.load(spark, data_dir)
    return slots.densify(
        _load_board_ids(spark, data_dir), cells, "board_id", {"kind": "."}
    )


def full_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the full rows on each saved board."""
    cells = BOARD_CELLS.load(spark, data_dir)
    return slots.complete_groups(_load_board_ids(spark, data_dir), cells, "board_id")


def compacted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove full rows and return the remaining cells with their new positions."""
    return slots.evict_and_compact(BOARD_CELLS.load(spark, data_dir), "board_id")


def with_profile(boards: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``n_cells``, ``max_height``, ``total_height``, ``n_holes`` and ``bumpiness``."""
    heights = F.col("heights")
    n_pairs = BOARD.n_lanes - 1
    adjacent_heights = F.slice(heights, 1, n_pairs), F.slice(heights, 2, n_pairs)
    height_diffs = F.zip_with(
        *adjacent_heights, lambda left, right: F.abs(left - right)
    )
    metrics_df = slots.with_lanes(boards, cells, "board_id").withColumns(
        {
            "heights": BOARD.heights(F.col("lanes")),
            "n_cells": _array_sum(F.transform("lanes", F.bit_count)),
        }
    )
    return metrics_df.select(
        *boards.columns,
        "n_cells",
        F.array_max(heights).cast("long").alias("max_height"),
        _array_sum(heights).alias("total_height"),
        (_array_sum(heights) - F.col("n_cells")).alias("n_holes"),
        _array_sum(height_diffs).alias("bumpiness"),
    )


def board_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cell count, heights, hole count and bumpiness of each saved board."""
    return with_profile(
        _load_board_ids(spark, data_dir), BOARD_CELLS.load(spark, data_dir)
    )


def occupancy_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's occupancy rate across saved boards, grouped by platform."""
    boards = BOARDS.load(spark, data_dir).select("board_id", "player_id")
    players = PLAYERS.load(spark, data_dir).select("player_id", "platform")
    joined_df = skew_join(boards, players, ["player_id"])
    platform = F.coalesce(
        F.nullif(ascii_lower(F.trim("platform")), F.lit("")), F.lit("unknown")
    )
    lanes = slots.with_lanes(
        joined_df, BOARD_CELLS.load(spark, data_dir), "board_id"
    ).select(
        platform.alias("platform"), F.posexplode("lanes").alias("lane", "occupied")
    )
    pos_counts = (
        F.count_if(bits.has_bit(F.col("occupied"), F.lit(pos)))
        for pos in range(BOARD.n_pos)
    )
    return (
        lanes.groupBy("platform", "lane")
        .agg(F.count("*").alias("n_boards"), F.array(*pos_counts).alias("counts"))
        .select("*", F.posexplode("counts").alias("pos", "n_occupied"))
        .select("platform", "pos", "lane", "n_boards", "n_occupied")
        .withColumn("share", F.col("n_occupied") / F.col("n_boards"))
    )


def free_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of empty cells in partly filled rows and flag those with nothing above them."""
    packed_df = slots.pack_rows(BOARD_CELLS.load(spark, data_dir), "board_id")
    row, lane = F.col("row"), F.col("first_lane")
    rows_above = F.slice("rows", 1, F.col("pos"))
    rows_df = (
        packed_df.select("*", F.posexplode("rows").alias("pos", "row"))
        .where(row != 0)
        .select("board_id", "pos", "row", bits.union(rows_above).alias("roof"))
    )
    run_starts = bits.without(F.shiftleft(row, 1).bitwiseOR(1), row)
    n_lanes = bits.lowest_set_bit(
        bits.shift_right(row.bitwiseOR(1 << BOARD.n_lanes), lane)
    )
    is_covered = (
        bits.shift_right(F.col("roof"), lane).bitwiseAND(
            bits.single_bit_mask(n_lanes) - 1
        )
        != 0
    )
    return (
        rows_df.withColumn("first_lane", F.explode(BOARD.lane_numbers()))
        .where(bits.has_bit(run_starts, lane))
        .select(
            "board_id",
            "pos",
            lane,
            n_lanes.alias("n_lanes"),
            (~is_covered).alias("open_above"),
        )
    )


def saved_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved score against its cleared row count to detect tampered saves."""
    verdict = score_verdict(F.col("score"), F.col("lines_total"))
    return BOARDS.load(spark, data_dir).select(
        "board_id", "player_id", "score", "lines_total", verdict.alias("verdict")
    )
