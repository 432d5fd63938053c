"""Compute the rotations, drops and landings available to each saved board's falling piece."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions import bits
from playledger.functions.grid import (
    BOARD,
    covered_cells,
    full_rows,
    translate_cells,
    rotate_clockwise,
    add_piece,
)
from playledger.operators import slots
from playledger.sources.tables import BOARD_CELLS, BOARDS


def rotation_kicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate each board's piece clockwise and report ``turned``, ``kicked`` or ``blocked``.

    A piece that cannot rotate in place is wall-kicked to the first lane shift that fits.
    ``lane`` and ``shape`` (as JSON) describe the resulting piece; a blocked piece is unchanged.
    """
    rotated = rotate_clockwise(F.col("shape"))
    shift = F.col("lane_shift")
    rotations_df = BOARDS.load(spark, data_dir).select(
        "board_id",
        "pos",
        "lane",
        F.to_json("shape").alias("before"),
        F.to_json(rotated).alias("after"),
        rotated.alias("shape"),
    )
    packed_df = slots.pack_lanes(BOARD_CELLS.load(spark, data_dir), "board_id")
    outcome = (
        F.when(shift == 0, "turned").when(shift != 0, "kicked").otherwise("blocked")
    )
    return slots.first_fit(rotations_df, packed_df, "board_id").select(
        "board_id",
        outcome.alias("outcome"),
        shift,
        (F.col("lane").cast("long") + F.coalesce(shift, F.lit(0))).alias("lane"),
        F.when(shift.isNull(), F.col("before"))
        .otherwise(F.col("after"))
        .alias("shape"),
    )


def best_drop_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drop lane that completes the most rows; ties go to the deepest, then leftmost."""
    boards_df = BOARDS.load(spark, data_dir).select(
        "board_id", covered_cells(F.col("shape"), F.lit(0), F.lit(0)).alias("outline")
    )
    piece = F.col("piece")
    lanes = F.col("lanes")
    drop_distance = F.col("landing_pos")
    origins = F.transform(
        BOARD.lane_numbers(), lambda edge: edge - F.array_min("outline.lane")
    )
    valid_origins = F.filter(
        origins, lambda lane: BOARD.fits(F.col("outline"), lanes, lane)
    )
    candidates_df = (
        slots.with_lanes(boards_df, BOARD_CELLS.load(spark, data_dir), "board_id")
        .withColumn("lane", F.explode(F.array_compact(valid_origins)))
        .withColumn("piece", translate_cells(F.col("outline"), right=F.col("lane")))
        .withColumn("landing_pos", BOARD.slack(piece, lanes))
        .withColumn(
            "n_complete",
            F.bit_count(
                full_rows(add_piece(lanes, translate_cells(piece, down=drop_distance)))
            ),
        )
    )
    best = F.max(
        F.struct("n_complete", "landing_pos", (-F.col("lane")).alias("leftness"))
    )
    return candidates_df.groupBy("board_id").agg(
        F.count("*").alias("n_options"),
        (-best.leftness).cast("int").alias("best_lane"),
        best.landing_pos.alias("landing_pos"),
        best.n_complete.cast("long").alias("n_complete"),
    )


def _valid_lanes_at(level: Column) -> Column:
    """Return a bitmask of valid lanes for the piece's left edge when its bottom is at ``level``."""
    left = F.col("left")
    right = F.col("right")
    bottom = F.col("bottom")

    def get_blocked_mask(cell: Column) -> Column:
        row = F.get("rows", (level - bottom + cell.pos).cast("int"))
        return bits.shift_right(F.coalesce(row, bits.literal_mask(0)), cell.lane - left)

    in_bounds_mask = bits.single_bit_mask(BOARD.n_lanes - (right - left)) - 1
    return bits.without(
        in_bounds_mask, bits.union(F.transform("piece", get_blocked_mask))
    )


def _extend_reachable_lanes(reached: Column, room: Column) -> Column:
    """Append the next level's reachable lane mask: step down, then sideways, within ``room``."""

    def expand_sideways(mask: Column, _: Column) -> Column:
        adjacent = F.shiftleft(mask, 1).bitwiseOR(F.shiftright(mask, 1))
        return mask.bitwiseOR(adjacent.bitwiseAND(room))

    seed_mask = F.element_at(reached, -1).bitwiseAND(room)
    return F.array_append(
        reached, F.aggregate(BOARD.lane_numbers(), seed_mask, expand_sideways)
    )


def reachable_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every origin at which the piece can land by moving left, right and down.

    A piece never moves up, so one scan from its level to the floor finds all landings. Levels
    entirely above the board are equivalent, so the scan starts at the last of them.
    """
    packed_df = slots.pack_rows(BOARD_CELLS.load(spark, data_dir), "board_id")
    left = F.col("left")
    right = F.col("right")
    bottom = F.col("bottom")
    piece_bounds = {
        "left": F.array_min("piece.lane"),
        "right": F.array_max("piece.lane"),
        "bottom": F.array_max("piece.pos"),
    }
    in_bounds = ~BOARD.is_outside(bottom, left) & ~BOARD.is_outside(bottom, right)
    first_level = F.greatest(bottom, F.lit(-1))
    levels = F.when(in_bounds, F.sequence(first_level, F.lit(BOARD.n_pos - 1)))
    # Append an empty mask as a floor sentinel: a piece lands when it cannot enter the next level.
    valid_masks = F.array_append(
        F.transform(levels, _valid_lanes_at), bits.literal_mask(0)
    )
    reachable_masks = F.aggregate(
        "rooms", F.array(bits.single_bit_mask(left)), _extend_reachable_lanes
    )
    landing_masks = F.zip_with(reachable_masks, "rooms", bits.without)
    landings_df = (
        slots.join_contents(BOARDS.load(spark, data_dir), packed_df, "board_id")
        .withColumn("piece", slots.piece_cells())
        .withColumns(piece_bounds)
        .withColumn("rooms", valid_masks)
        .select(
            "*",
            F.posexplode(F.slice(landing_masks, 2, BOARD.n_pos + 1)).alias(
                "depth", "edges"
            ),
        )
        .where(F.col("edges") != 0)
        .withColumn("edge", F.explode(BOARD.lane_numbers()))
        .where(bits.has_bit(F.col("edges"), F.col("edge")))
    )
    return landings_df.select(
        "board_id",
        (F.col("pos") + first_level + F.col("depth") - bottom).alias("landing_pos"),
        (F.col("lane") - left + F.col("edge")).alias("landing_lane"),
    )
