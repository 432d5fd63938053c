"""Find the best landing that each saved board's piece can reach by steps, rotations and wall kicks.

Spark packs the boards, computes each piece's rotations and valid placements, and ranks the
landings. Only the breadth-first search runs in Python, vectorized across the boards of a batch.
Placements are stored as lane bitmasks indexed by rotation, level and board.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions import bits
from playledger.functions.grid import (
    BOARD,
    covered_cells,
    translate_cells,
    all_rotations,
)
from playledger.operators import slots
from playledger.plans.skew import repartition_for_parallelism
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Store, Version
from playledger.sources.tables import BOARD_CELLS, BOARDS

# The first rotation truncates a ragged shape, so the fourth may not restore the original.
_NEXT_ROTATION = (1, 2, 3, 4, 1)

# Boards are bucketed by level count and padded to the bucket's maximum, so padding stays below this.
_LEVEL_BAND = 32

_LANDINGS_SCHEMA = "array<struct<n_turns:int,level:int,edge:int,n_moves:bigint>>"
_LANDING_ARROW_TYPE = pa.struct(
    {
        "n_turns": pa.int32(),
        "level": pa.int32(),
        "edge": pa.int32(),
        "n_moves": pa.int64(),
    }
)


def _shift_lanes(masks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    right, left = (
        shift.clip(0, BOARD.n_lanes).astype(np.uint16) for shift in (offsets, -offsets)
    )
    return masks << right >> left


def _expand_frontier(
    frontier: np.ndarray, rooms: np.ndarray, lefts: np.ndarray
) -> np.ndarray:
    """Return the placements reachable from ``frontier`` in one step or rotation."""
    reached = frontier << 1 | frontier >> 1
    reached[:, 1:] |= frontier[:, :-1]
    for unrotated, left, next_rotation in zip(frontier, lefts, _NEXT_ROTATION):
        for kick in slots.SHIFTS:
            offsets = lefts[next_rotation] - left + kick
            rotated = _shift_lanes(unrotated, offsets) & rooms[next_rotation]
            reached[next_rotation] |= rotated
            unrotated = unrotated & ~_shift_lanes(rotated, -offsets)
    return reached & rooms


def _get_drop_paths(
    placements: np.ndarray, rooms: np.ndarray, levels: slice
) -> np.ndarray:
    """Return every placement that the pieces at ``levels`` pass through in a straight drop."""
    paths = np.zeros_like(placements)
    paths[:, levels] = placements[:, levels]
    for level in range(1, rooms.shape[1]):
        paths[:, level] |= paths[:, level - 1] & rooms[:, level]
    return paths


def _search_landings(
    rooms: np.ndarray, lefts: np.ndarray, edges: np.ndarray, n_skipped: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``board, n_turns, level, edge, n_moves`` arrays for the landings of many boards.

    Each landing is yielded up to twice, with the minimum move count for a drop from the first
    level and for a drop from any lower level.
    """
    frontier = np.zeros_like(rooms)
    grounded = rooms.copy()
    frontier[0, 0] = _shift_lanes(np.uint16(1), edges) & rooms[0, 0]
    grounded[:, :-1] &= ~rooms[:, 1:]
    drop_cases = (slice(1), 0 * n_skipped, grounded), (
        slice(1, None),
        n_skipped,
        grounded.copy(),
    )
    visited, n_moves = frontier, 0
    while frontier.any():
        for levels, extra_moves, unreached in drop_cases:
            landed = _get_drop_paths(frontier, rooms, levels) & unreached
            unreached ^= landed
            flat_indices = np.flatnonzero(landed > 0)
            mask_index, edge = np.nonzero(
                landed.take(flat_indices)[:, None] >> np.arange(BOARD.n_lanes) & 1
            )
            n_turns, level, board = np.unravel_index(
                flat_indices[mask_index], rooms.shape
            )
            yield board, n_turns, level, edge, n_moves + extra_moves[board]
        frontier = _expand_frontier(frontier, rooms, lefts) & ~visited
        visited, n_moves = visited | frontier, n_moves + 1


def _find_batch_landings(
    rooms: pa.Array, lefts: pa.Array, edges: pa.Array, n_skipped: pa.Array
) -> pa.Array:
    """Return the landings of each board in a batch, typed as `_LANDINGS_SCHEMA`.

    ``rooms`` holds each board's bitmasks of valid lanes, indexed by rotation and level.
    """
    n_boards = len(rooms)
    n_rotations = len(_NEXT_ROTATION)
    masks = rooms.flatten().flatten().to_numpy().astype(np.uint16)
    lengths = rooms.flatten().value_lengths().to_numpy()
    offsets = (lengths.cumsum() - lengths).reshape(-1, n_rotations).T
    n_levels = lengths[::n_rotations]
    lefts = lefts.flatten().to_numpy().reshape(-1, n_rotations).T
    edges = edges.to_numpy()
    n_skipped = n_skipped.to_numpy()

    results = [np.empty((1 + len(_LANDING_ARROW_TYPE), 0), np.int64)]
    for bucket in np.unique(n_levels // _LEVEL_BAND):
        indices = np.flatnonzero(n_levels // _LEVEL_BAND == bucket)
        level = np.arange(n_levels[indices].max())[:, None]
        padded = masks.take(offsets[:, None, indices] + level, mode="clip") * (
            level < n_levels[indices]
        )
        for board, *fields in _search_landings(
            padded, lefts[:, indices], edges[indices], n_skipped[indices]
        ):
            results.append(np.stack([indices[board], *fields]))
    results = np.hstack(results)
    boards, *fields = results[:, np.argsort(results[0], kind="stable")]
    landings = pa.StructArray.from_arrays(fields, _LANDING_ARROW_TYPE.names).cast(
        _LANDING_ARROW_TYPE
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boards, np.arange(n_boards + 1)), landings
    )


def _get_rotation_cells(shape: Column) -> Column:
    """Return the cells of a shape at the origin after zero to four rotations."""
    width = F.array_min(
        F.transform(shape, lambda row: F.coalesce(F.array_size(row), F.lit(0)))
    )
    shapes = F.array_prepend(
        all_rotations(F.transform(shape, lambda row: F.slice(row, 1, width))), shape
    )
    return F.transform(
        shapes, lambda rotated: covered_cells(rotated, F.lit(0), F.lit(0))
    )


def _valid_lane_masks(outline: Column, left: Column) -> Column:
    """Return a bitmask of valid lanes for the outline's left edge, per origin from ``top`` down."""

    def get_mask_at(pos: Column) -> Column:
        def intersect_free_lanes(edges: Column, cell: Column) -> Column:
            row = F.coalesce(
                F.get("rows", (pos + cell.pos).cast("int")), bits.literal_mask(0)
            )
            free = F.when(
                pos + cell.pos < BOARD.n_pos, bits.without(full_mask, row)
            ).otherwise(0)
            return edges.bitwiseAND(
                bits.shift_right(free, F.least(cell.lane - left, F.lit(63)))
            )

        return F.aggregate(
            outline,
            F.when(F.size(outline) > 0, full_mask).otherwise(0),
            intersect_free_lanes,
        )

    full_mask = bits.literal_mask((1 << BOARD.n_lanes) - 1)
    return F.transform(
        F.sequence("top", F.greatest("top", F.lit(BOARD.n_pos - 1))), get_mask_at
    )


def _count_full_rows(piece: Column) -> Column:
    """Count the full rows after placing ``piece``, which must fit on the board."""

    def is_completed(pos: Column) -> Column:
        n_added = F.size(F.filter(piece, lambda cell: cell.pos == pos))
        n_occupied = F.coalesce(F.bit_count(F.get("rows", pos.cast("int"))), F.lit(0))
        return (pos >= 0) & (n_added + n_occupied == BOARD.n_lanes)

    return F.size(F.filter(F.array_distinct(piece.pos), is_completed)) + F.col("n_full")


def recommend_landings(boards: DataFrame, cells: DataFrame) -> DataFrame:
    """Return ``n_landings`` and the best landing's completed rows, cells and move count per board.

    Boards whose piece does not fit are omitted. Landings are ranked by most completed rows, then
    greatest depth, then lowest cell numbers. For a piece far above the board, the search starts
    just above the board and the skipped downward steps are added to the move count.
    """
    search_udf = F.arrow_udf(_find_batch_landings, _LANDINGS_SCHEMA)
    max_pos = F.array_max(
        F.transform("outlines", lambda outline: F.array_max(outline.pos))
    )
    lefts = F.transform(
        "outlines", lambda outline: F.coalesce(F.array_min(outline.lane), F.lit(0))
    )
    full_rows = F.filter("rows", lambda row: F.bit_count(row) == BOARD.n_lanes)
    packed_df = slots.pack_rows(cells, "board_id")
    pieces_df = (
        slots.join_contents(
            repartition_for_parallelism(boards, "board_id"), packed_df, "board_id"
        )
        .withColumn("outlines", _get_rotation_cells(F.col("shape")))
        .withColumns(
            {"lefts": lefts, "top": F.greatest(F.col("pos").cast("long"), -max_pos - 2)}
        )
        .withColumn("n_full", F.coalesce(F.array_size(full_rows), F.lit(0)))
        # A generator keeps these lambdas out of the UDF's arguments, where Spark rejects them.
        .withColumn(
            "rooms",
            F.explode(F.array(F.zip_with("outlines", "lefts", _valid_lane_masks))),
        )
    )
    landings = search_udf(
        "rooms", "lefts", F.col("lane") + F.col("lefts")[0], F.col("top") - F.col("pos")
    )
    pos_offset = F.col("top") + F.col("level")
    lane_offset = F.col("edge") - F.get("lefts", "n_turns")
    piece = F.col("piece")
    landings_df = (
        pieces_df.select(
            "board_id", "rows", "n_full", "outlines", "lefts", "top", F.inline(landings)
        )
        .withColumn(
            "piece",
            translate_cells(F.get("outlines", "n_turns"), pos_offset, lane_offset),
        )
        .groupBy(
            "board_id",
            (-_count_full_rows(piece)).alias("shortfall"),
            F.aggregate(
                piece, bits.literal_mask(0), lambda acc, cell: acc - cell.pos
            ).alias("height"),
            F.transform(
                piece, lambda cell: BOARD.cell_number(cell.pos, cell.lane)
            ).alias("cells"),
        )
        .agg(F.min("n_moves").alias("n_moves"))
    )
    best = F.min(F.struct("shortfall", "height", "cells", "n_moves"))
    return landings_df.groupBy("board_id").agg(
        F.count("*").alias("n_landings"),
        (-best.shortfall).cast("long").alias("n_complete"),
        F.array_join(best.cells.cast("array<string>"), ",").alias("cells"),
        best.n_moves.alias("n_moves"),
    )


def run_move_advice(
    spark: SparkSession, boards: str, cells: str, output: str
) -> Version:
    """Find the best reachable landing for every saved board, and publish the ``advice`` table."""
    with Store(spark, output).publish() as version:
        version.write(
            "advice",
            recommend_landings(
                BOARDS.read(spark, boards), BOARD_CELLS.read(spark, cells)
            ),
        )
    return version


def move_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved board's best reachable landing, as published by `run_move_advice`."""
    input_paths = BOARDS.path(data_dir), BOARD_CELLS.path(data_dir)
    return run_move_advice(
        spark, *input_paths, scratch_folder(spark, "move-advice")
    ).read("advice")
