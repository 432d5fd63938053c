"""Operators on sparse occupancy tables and multi-slot requests (claims).

``slots`` has a row ``(key, pos, lane, ...)`` for each occupied cell of the grid identified by
``key``; duplicate rows and out-of-bounds cells are ignored. ``claims`` has a row
``(id, key, shape, pos, lane, ...)`` for each request: a mask and its origin. Claims are
deduplicated and evaluated independently, and a key without slots is treated as an empty grid.
A `Grid` may have any bounds, but checking claims takes one bit per cell. For long, sparse grids,
and for claims that list their cells explicitly, use `calendars`.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions import bits, grid_batches
from playledger.functions.grid import BOARD, Board, Grid, covered_cells
from playledger.plans.skew import repartition_for_parallelism, skew_join
from playledger.plans.timeline import Timeline, total
from playledger.sources.scratch import materialize

# Lane offsets to try when placing a claim, in order of preference.
SHIFTS = (0, -1, 1, -2, 2)

# Grids with more bitsets than this are packed in two stages instead of one aggregate per bitset.
_MAX_SETS_AS_COLUMNS = 32


def explode_matrix_outer(
    df: DataFrame, column: str = "shape", pos: str = "pos", lane: str = "lane"
) -> DataFrame:
    """Explode like `explode_matrix`, but emit a null cell for unset entries and empty masks."""
    matrix_rows = df.select("*", F.posexplode_outer(column).alias("_i", "_line"))
    entries = matrix_rows.select("*", F.posexplode_outer("_line").alias("_j", "_entry"))
    is_set = F.col("_entry") != 0
    return entries.select(
        *df.columns,
        F.when(is_set, F.col(pos).cast("long") + F.col("_i")).alias("cell_pos"),
        F.when(is_set, F.col(lane).cast("long") + F.col("_j")).alias("cell_lane"),
    )


def explode_matrix(
    df: DataFrame, column: str = "shape", pos: str = "pos", lane: str = "lane"
) -> DataFrame:
    """Emit a row per non-zero mask entry, with origin-adjusted ``cell_pos`` and ``cell_lane``."""
    return explode_matrix_outer(df, column, pos, lane).where(
        F.col("cell_pos").isNotNull()
    )


def filter_in_bounds(slots: DataFrame, grid: Grid = BOARD) -> DataFrame:
    """Keep the rows whose cell is within the grid bounds."""
    return slots.where(grid.contains(F.col("pos"), F.col("lane")))


def _collect_sets_by_index(index: Column, member: Column, n_sets: int) -> Column:
    """Aggregate ``member`` values into an array with one bitset per ``index`` value."""
    bit = bits.single_bit_mask(member)
    return F.array(
        *(F.bit_or(F.when(index == i, bit).otherwise(0)) for i in range(n_sets))
    )


def _to_dense_array(entries: Column, length: int) -> Column:
    """Build an array with each entry's ``members`` at index ``number`` and zeros elsewhere."""
    sorted_entries = F.sort_array(entries)
    prev_indices = F.slice(
        F.array_prepend(sorted_entries.number, -1), 1, F.size(sorted_entries)
    )

    def pad_entry(entry: Column, prev_index: Column) -> Column:
        padding = F.array_repeat(bits.literal_mask(0), entry.number - prev_index - 1)
        return F.array_append(padding, entry.members)

    trailing_padding = F.array_repeat(
        bits.literal_mask(0), length - 1 - F.array_max(entries.number)
    )
    return F.concat(
        F.flatten(F.zip_with(sorted_entries, prev_indices, pad_entry)), trailing_padding
    )


def pack_lanes(slots: DataFrame, key: str, grid: Grid = BOARD) -> DataFrame:
    """Return one row per grid with ``lanes``, the occupied positions of each lane as bitsets."""
    band, bit_index = grid.banded(F.col("pos"))
    set_index = grid.set_number(band, F.col("lane"))
    n_sets = grid.n_bands * grid.n_lanes
    cells = filter_in_bounds(slots, grid)
    if n_sets <= _MAX_SETS_AS_COLUMNS:
        return cells.groupBy(key).agg(
            _collect_sets_by_index(set_index, bit_index, n_sets).alias("lanes")
        )
    members = F.bit_or(bits.single_bit_mask(bit_index)).alias("members")
    bitsets = cells.groupBy(key, set_index.alias("number")).agg(members)
    lanes = _to_dense_array(F.collect_list(F.struct("number", "members")), n_sets)
    return bitsets.groupBy(key).agg(lanes.alias("lanes"))


def pack_runs(runs: DataFrame, key: str, grid: Grid = BOARD) -> DataFrame:
    """Pack runs of ``length`` cells from ``pos, lane`` like `pack_lanes`, without a row per cell.

    Runs may overlap and wrap to later positions, and are clipped at the end of the grid. Runs that
    start out of bounds or have no positive length are ignored. A run is split only where it enters
    another strip of lanes, and each segment sets the bits of all its lanes in one aggregation step.
    """
    strip_width = min(grid.n_lanes, _MAX_SETS_AS_COLUMNS)
    n_strips = -(-grid.n_lanes // strip_width)

    def div_mod(dividend: Column, divisor: int) -> tuple[Column, Column]:
        return F.call_function("div", dividend, F.lit(divisor)), dividend % divisor

    def get_segment_index(cell: Column) -> Column:
        pos, lane = div_mod(cell, grid.n_lanes)
        return pos * n_strips + div_mod(lane, strip_width)[0]

    start = grid.cell_number(F.col("pos").cast("long"), F.col("lane"))
    end = start + F.least(F.col("length"), grid.n_pos * grid.n_lanes - start)
    segment_index = F.explode(
        F.sequence(get_segment_index(start), get_segment_index(end - 1))
    )
    segments = (
        filter_in_bounds(runs, grid)
        .where(F.col("length") > 0)
        .select(key, start, end, segment_index)
    )

    pos, strip = div_mod(F.col("_piece"), n_strips)
    (band, bit_index), origin = grid.banded(pos), grid.cell_number(
        pos, strip * strip_width
    )
    relative_bounds = F.col("_first") - origin, F.col("_end") - origin
    strip_segments = (
        segments.toDF(key, "_first", "_end", "_piece")
        .select(
            key,
            band,
            strip * strip_width,
            bits.single_bit_mask(bit_index),
            *relative_bounds,
        )
        .toDF(key, "_band", "_lane", "_bit", "_first", "_end")
    )

    def aggregate_lane_bits(offset: int) -> Column:
        is_covered = (F.col("_first") <= offset) & (F.col("_end") > offset)
        return F.bit_or(F.when(is_covered, F.col("_bit")).otherwise(0))

    def build_entry(bitset: Column, offset: Column) -> Column:
        set_index = grid.set_number(F.col("_band"), F.col("_lane") + offset)
        return F.struct(set_index.alias("number"), bitset.alias("members"))

    bitsets = F.slice(
        F.array(*map(aggregate_lane_bits, range(strip_width))),
        1,
        grid.n_lanes - F.col("_lane"),
    )
    strips = strip_segments.groupBy(key, "_band", "_lane").agg(bitsets.alias("_sets"))
    entries = F.flatten(F.collect_list(F.transform("_sets", build_entry)))
    return strips.groupBy(key).agg(
        _to_dense_array(entries, grid.n_bands * grid.n_lanes).alias("lanes")
    )


def pack_rows(slots: DataFrame, key: str, grid: Board = BOARD) -> DataFrame:
    """Return one row per grid with ``rows``, the occupied lanes of each position as bitsets."""
    row_bitsets = _collect_sets_by_index(F.col("pos"), F.col("lane"), grid.n_pos)
    return filter_in_bounds(slots, grid).groupBy(key).agg(row_bitsets.alias("rows"))


def unpack_lanes(packed: DataFrame, column: str, grid: Board = BOARD) -> DataFrame:
    """Explode a column of packed lanes into one row per set cell, with ``pos`` and ``lane``."""
    other_columns = packed.drop(column, "pos", "lane").columns
    lanes = packed.select(
        *other_columns, F.posexplode(column).alias("lane", "_positions")
    )
    cells = lanes.where(F.col("_positions") != 0).withColumn(
        "pos", F.explode(grid.positions())
    )
    return cells.where(bits.has_bit(F.col("_positions"), F.col("pos"))).drop(
        "_positions"
    )


def join_contents(grids: DataFrame, contents: DataFrame, key: str) -> DataFrame:
    """Left join two DataFrames that each have one row per grid.

    Both grow with the data but compress so well that Spark underestimates their size. The
    sort-merge hint stops it from broadcasting one and processing all grids in a few scan tasks.
    """
    return grids.join(contents.hint("merge"), key, "left")


def with_lanes(
    grids: DataFrame,
    slots: DataFrame,
    key: str,
    grid: Grid = BOARD,
    pack_fn: Callable[[DataFrame, str, Grid], DataFrame] = pack_lanes,
) -> DataFrame:
    """Add ``lanes`` to a DataFrame with one row per grid."""
    joined = join_contents(grids, pack_fn(slots, key, grid), key)
    return joined.withColumn("lanes", F.coalesce("lanes", grid.empty()))


def piece_cells() -> Column:
    """Return the cells covered by a row's ``shape`` at its origin."""
    return covered_cells(F.col("shape"), F.col("pos"), F.col("lane"))


def _aggregate_claim_cells(
    claims: DataFrame, packed: DataFrame, key: str, grid: Grid, agg_expr: Column
) -> DataFrame:
    """Replace each claim's mask with ``agg_expr``, an aggregate over its cells and their grid.

    The exploded cells are aggregated map-side, so only one row per claim is shuffled.
    The same shuffle deduplicates the claims.
    """
    joined = skew_join(claims, packed, [key])
    joined = joined.withColumn("lanes", F.coalesce("lanes", grid.empty()))
    return (
        explode_matrix_outer(joined)
        .groupBy(*claims.drop("shape").columns)
        .agg(agg_expr)
    )


def _all_free(grid: Grid, shift: int = 0) -> Column:
    is_free = grid.is_free(
        F.col("cell_pos"), F.col("cell_lane") + shift, F.col("lanes")
    )
    return F.coalesce(F.bool_and(is_free), F.lit(True))


def check_claims(
    claims: DataFrame, packed: DataFrame, key: str, grid: Grid = BOARD
) -> DataFrame:
    """Flag each claim with ``ok``: all its cells are in bounds and free. See `pack_lanes`."""
    return _aggregate_claim_cells(
        claims, packed, key, grid, _all_free(grid).alias("ok")
    )


def first_fit(
    claims: DataFrame,
    packed: DataFrame,
    key: str,
    grid: Grid = BOARD,
    shifts: Sequence[int] = SHIFTS,
) -> DataFrame:
    """Return each claim with ``lane_shift``: the first of ``shifts`` at which it fits, or null."""
    lane_shift = F.coalesce(
        *(F.when(_all_free(grid, shift), shift) for shift in shifts)
    )
    return _aggregate_claim_cells(
        claims, packed, key, grid, lane_shift.alias("lane_shift")
    )


def next_blocker(
    claims: DataFrame, packed: DataFrame, key: str, grid: Grid = BOARD
) -> DataFrame:
    """Return the non-empty claims that fit, with ``slack``, the gap to their first blocker."""
    cell_args = F.col("cell_pos"), F.col("cell_lane"), F.col("lanes")
    min_clearance = F.min(F.when(grid.is_free(*cell_args), grid.room_below(*cell_args)))
    slack = F.when(_all_free(grid), min_clearance).alias("slack")
    return _aggregate_claim_cells(claims, packed, key, grid, slack).dropna(
        subset="slack"
    )


def answer_claims(
    claims: DataFrame,
    packed: DataFrame,
    key: str,
    grid: Grid = BOARD,
    shifts: Sequence[int] = SHIFTS,
) -> DataFrame:
    """Compute `first_fit` and `next_blocker` in one pass for every claim, including duplicates."""
    as_bytes = F.arrow_udf(grid_batches.as_bytes, "binary")
    grids = packed.withColumn("lanes", as_bytes(F.coalesce("lanes", grid.empty())))
    joined = skew_join(
        claims, repartition_for_parallelism(grids, key).hint("merge"), [key]
    )
    passthrough = joined.drop("shape", "lanes", "lane_shift", "slack")
    passthrough_columns = passthrough.columns

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bitsets = grid_batches.bytes_to_bitsets(batch["lanes"], grid)
            pieces = batch["shape"], (batch["_pos"], batch["_lane"])
            shift, slack = grid_batches.shifts_and_slacks(
                bitsets, *pieces, grid, shifts
            )
            output_batch = batch.select(passthrough_columns).append_column(
                "lane_shift", shift
            )
            yield output_batch.append_column("slack", slack)

    origin_columns = {f"_{name}": F.col(name).cast("long") for name in ("pos", "lane")}
    output_template = passthrough.selectExpr(
        "*", "int(NULL) AS lane_shift", "bigint(NULL) AS slack"
    )
    return joined.withColumns(origin_columns).mapInArrow(
        evaluate_batches, output_template.schema
    )


def footprints(
    claims: DataFrame, packed: DataFrame, key: str, grid: Board = BOARD
) -> DataFrame:
    """Compute each claim's ``footprint``: its cells as packed lanes, or null if it does not fit."""
    pos, lane = F.col("cell_pos"), F.col("cell_lane")
    claim_bitsets = _collect_sets_by_index(
        F.when(grid.contains(pos, lane), lane), pos, grid.n_lanes
    )
    footprint = F.when(_all_free(grid), claim_bitsets).alias("footprint")
    return _aggregate_claim_cells(claims, packed, key, grid, footprint)


def complete_groups(
    grids: DataFrame, slots: DataFrame, key: str, grid: Grid = BOARD
) -> DataFrame:
    """Add ``n_complete``, the number of fully occupied positions, to each row of ``grids``."""
    packed = with_lanes(grids, slots, key, grid)
    with_full_positions = packed.withColumn(
        "_full", grid.full_positions(F.col("lanes"))
    )
    n_complete = (
        grid.count_from(F.lit(0), F.col("_full")).cast("long").alias("n_complete")
    )
    return with_full_positions.select(*grids.columns, n_complete)


def rank_index(slots: DataFrame, key: str, grid: Grid = BOARD) -> DataFrame:
    """Return ``key, band, full, n_below`` for each non-empty band of positions.

    ``full`` is the bitset of the band's complete positions, and ``n_below`` counts those in all
    later bands. One row is enough to count the complete positions below any position in its band.
    """
    band, bit_index = grid.banded(F.col("pos"))
    by_lane = filter_in_bounds(slots, grid).groupBy(key, band.alias("band"), "lane")
    full_mask = (
        F.when(F.count("*") == grid.n_lanes, F.bit_and("members"))
        .otherwise(0)
        .alias("full")
    )
    bands = (
        by_lane.agg(F.bit_or(bits.single_bit_mask(bit_index)).alias("members"))
        .groupBy(key, "band")
        .agg(full_mask)
    )
    if grid.n_bands == 1:
        return bands.withColumn("n_below", F.lit(0))
    with_height = materialize(bands).withColumn("_height", -F.col("band"))
    n_full = F.bit_count("full")
    running_counts = Timeline.of(
        with_height, [key], ["_height"], repeats="absent"
    ).scan(_n=total(n_full))
    return running_counts.rows.select(
        *bands.columns, (F.col("_n") - n_full).alias("n_below")
    )


def evict_and_compact(slots: DataFrame, key: str, grid: Grid = BOARD) -> DataFrame:
    """Remove complete positions and close the gaps; ``old_pos`` is each cell's original position.

    Each cell joins to a single `rank_index` row, regardless of grid height.
    """
    pos = F.col("pos")
    index = rank_index(slots, key, grid).toDF(key, "_band", "_full", "_n_below")
    band, bit_index = grid.banded(pos)
    cells = filter_in_bounds(slots, grid).distinct().withColumn("_band", band)
    joined = cells.join(index.hint("merge"), [key, "_band"])
    full_mask = F.col("_full")
    new_pos = (
        pos + F.col("_n_below") + F.bit_count(bits.shift_right(full_mask, bit_index))
    )
    pos_columns = {"pos": new_pos.cast(slots.schema["pos"].dataType), "old_pos": pos}
    return (
        joined.where(~bits.has_bit(full_mask, bit_index))
        .withColumns(pos_columns)
        .select(*slots.columns, "old_pos")
    )


def densify(
    grids: DataFrame,
    slots: DataFrame,
    key: str,
    defaults: Mapping[str, object],
    grid: Grid = BOARD,
) -> DataFrame:
    """Return every cell of every grid with an ``occupied`` flag and the columns in ``defaults``.

    Empty cells take the default values. Positions are joined while still sparse, so the dense
    rows are never shuffled.
    """
    entry = F.struct(F.col("lane").cast("int"), F.struct(*defaults))
    by_lane = F.map_from_entries(F.collect_set(entry))
    sparse = (
        filter_in_bounds(slots, grid).groupBy(key, "pos").agg(by_lane.alias("_cells"))
    )
    dense = (
        grids.withColumn("pos", F.explode(grid.positions()))
        .join(sparse.hint("merge"), [key, "pos"], "left")
        .withColumn("lane", F.explode(grid.lane_numbers()))
    )
    is_occupied = F.col("_cell").isNotNull()
    payload = (
        F.when(is_occupied, F.col("_cell")[name]).otherwise(default).alias(name)
        for name, default in defaults.items()
    )
    return dense.withColumn("_cell", F.try_element_at("_cells", "lane")).select(
        *grids.columns, "pos", "lane", is_occupied.alias("occupied"), *payload
    )
