"""Column expressions for occupancy grids and piece placement.

Positions (rows) are indexed from 0 at the top and lanes (columns) from 0 at the left. Occupancy is
stored as ``lanes``: an array with one bitmask per lane for the first band of 62 positions, then
for the next band, and so on. A grid is thus a single value with one bit per cell, regardless of
duplicate cell records, so a collision check needs only one equi-join.
A piece is stored as ``cells``: an array of ``(pos, lane)``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions import bits

BAND = 62


def covered_cells(shape: Column, pos: Column, lane: Column) -> Column:
    """Return the cells covered by a mask's non-zero entries. Masks may be null, empty or ragged."""

    def row_to_cells(row: Column, i: Column) -> Column:
        def entry_to_cell(entry: Column, j: Column) -> Column:
            coords = (pos.cast("long") + i).alias("pos"), (lane.cast("long") + j).alias(
                "lane"
            )
            return F.when(entry != 0, F.struct(*coords))

        return F.transform(row, entry_to_cell)

    cells = F.array_compact(
        F.flatten(F.array_compact(F.transform(shape, row_to_cells)))
    )
    return F.coalesce(cells, F.array())


def rotate_clockwise(shape: Column) -> Column:
    """Rotate a shape mask 90 degrees clockwise. Null and missing entries become zero."""
    width = F.greatest(F.array_max(F.transform(shape, F.array_size)), F.lit(0))

    def build_rotated_row(_: Column, j: Column) -> Column:
        return F.transform(
            F.reverse(shape), lambda row: F.coalesce(F.get(row, j), F.lit(0))
        )

    return F.transform(F.array_repeat(F.lit(0), width), build_rotated_row)


def all_rotations(shape: Column) -> Column:
    """Return a shape mask rotated clockwise by 90, 180, 270 and 360 degrees."""

    def append_rotation(acc: Column, _: Column) -> Column:
        return F.array_append(acc, rotate_clockwise(F.element_at(acc, -1)))

    return F.slice(
        F.aggregate(F.sequence(F.lit(1), F.lit(4)), F.array(shape), append_rotation),
        2,
        4,
    )


def translate_cells(
    cells: Column, down: Column | int = 0, right: Column | int = 0
) -> Column:
    """Offset a piece's cells by ``down`` positions and ``right`` lanes."""
    return F.transform(
        cells,
        lambda c: F.struct((c.pos + down).alias("pos"), (c.lane + right).alias("lane")),
    )


def add_piece(lanes: Column, cells: Column) -> Column:
    """Add a piece to a `Board`. The piece must fit; cells above the top are not stored."""

    def add_cell(acc: Column, cell: Column) -> Column:
        def update_lane(mask: Column, lane: Column) -> Column:
            is_in_lane = (cell.lane == lane) & (cell.pos >= 0)
            return F.when(
                is_in_lane, mask.bitwiseOR(bits.single_bit_mask(cell.pos))
            ).otherwise(mask)

        return F.transform(acc, update_lane)

    return F.aggregate(cells, lanes, add_cell)


def full_rows(lanes: Column) -> Column:
    """Return a bitmask of the positions occupied in every lane of a `Board`."""
    return F.aggregate(
        lanes, bits.literal_mask(-1), lambda acc, mask: acc.bitwiseAND(mask)
    )


@dataclass(frozen=True)
class Grid:
    """Grid dimensions and collision checks. The space above the top is empty and unbounded."""

    n_pos: int = 20
    n_lanes: int = 10

    def __post_init__(self) -> None:
        if self.n_pos < 1 or self.n_lanes < 1:
            raise ValueError("a grid needs a position and a lane")

    @property
    def n_bands(self) -> int:
        """The number of bitmasks needed to store one lane."""
        return -(-self.n_pos // BAND)

    def _of_bands(
        self, map_fn: Callable[[Column], Column], reduce_fn: Callable
    ) -> Column:
        """Map each band to a value and reduce the array. A single band skips the array."""
        if self.n_bands == 1:
            return map_fn(F.lit(0))
        return reduce_fn(
            F.transform(F.sequence(F.lit(0), F.lit(self.n_bands - 1)), map_fn)
        )

    def banded(self, pos: Column) -> tuple[Column, Column]:
        """Split an in-bounds position into its band index and bit index."""
        if self.n_bands == 1:
            return F.lit(0), pos
        return F.call_function("div", pos, F.lit(BAND)).cast("int"), pos % BAND

    def set_number(self, band: Column, lane: Column) -> Column:
        """Return the index in ``lanes`` of the bitmask for a band and lane."""
        return (band * self.n_lanes + lane).cast("int")

    def positions(self) -> Column:
        """Return all positions as an array."""
        return F.sequence(F.lit(0), F.lit(self.n_pos - 1))

    def lane_numbers(self) -> Column:
        """Return all lane indices as an array."""
        return F.sequence(F.lit(0), F.lit(self.n_lanes - 1))

    def empty(self) -> Column:
        """Return the ``lanes`` array of an empty grid."""
        return F.array_repeat(bits.literal_mask(0), self.n_bands * self.n_lanes)

    def contains(self, pos: Column, lane: Column) -> Column:
        """Check whether a cell is within the grid's stored area."""
        return pos.between(0, self.n_pos - 1) & lane.between(0, self.n_lanes - 1)

    def is_outside(self, pos: Column, lane: Column) -> Column:
        """Check whether a cell is beyond the left, right or bottom edge."""
        return ~lane.between(0, self.n_lanes - 1) | (pos >= self.n_pos)

    def is_occupied(self, pos: Column, lane: Column, lanes: Column) -> Column:
        """Check whether a cell on the grid is occupied."""
        band, bit_index = self.banded(pos)
        return bits.has_bit(F.get(lanes, self.set_number(band, lane)), bit_index)

    def is_free(self, pos: Column, lane: Column, lanes: Column) -> Column:
        """Check whether a cell is within bounds and unoccupied, so a piece may cover it."""
        return (
            F.when(self.is_outside(pos, lane), False)
            .when(pos < 0, True)
            .otherwise(~self.is_occupied(pos, lane, lanes))
        )

    def room_below(self, pos: Column, lane: Column, lanes: Column) -> Column:
        """Count the free cells below a free cell, down to the next occupied cell or the floor."""

        def find_first_blocker(band: Column) -> Column:
            start_bit = F.least(F.greatest(pos - band * BAND, F.lit(0)), F.lit(BAND))
            bits_below = bits.shift_right(
                F.get(lanes, self.set_number(band, lane)), start_bit
            )
            return F.when(
                bits_below != 0,
                band * BAND + start_bit + bits.lowest_set_bit(bits_below),
            )

        # Most cells are blocked within their own band, so search the others only as a fallback.
        current_band, _ = self.banded(F.greatest(pos, F.lit(0)))
        fallbacks = (
            [self._of_bands(find_first_blocker, F.array_min)]
            if self.n_bands > 1
            else []
        )
        return (
            F.coalesce(find_first_blocker(current_band), *fallbacks, F.lit(self.n_pos))
            - pos
            - 1
        )

    def fits(self, cells: Column, lanes: Column, right: Column | int = 0) -> Column:
        """Check whether every cell of a piece is free after shifting it by ``right`` lanes."""
        return F.forall(
            cells, lambda cell: self.is_free(cell.pos, cell.lane + right, lanes)
        )

    def holds(self, cells: Column, lanes: Column) -> Column:
        """Check whether a piece is non-empty and fits, so that it can be dropped."""
        return (F.size(cells) > 0) & self.fits(cells, lanes)

    def slack(self, cells: Column, lanes: Column) -> Column:
        """Return a piece's drop distance to an occupied cell or the floor. The piece must fit."""
        return F.array_min(
            F.transform(cells, lambda c: self.room_below(c.pos, c.lane, lanes))
        )

    def cell_number(self, pos: Column, lane: Column) -> Column:
        """Return a cell's row-major index, starting from the top left."""
        return pos * self.n_lanes + lane

    def full_positions(self, lanes: Column) -> Column:
        """Return the positions occupied in every lane, as one bitmask per band."""
        band_starts = F.sequence(
            F.lit(1), F.lit(self.n_bands * self.n_lanes), F.lit(self.n_lanes)
        )
        return F.transform(
            band_starts, lambda start: full_rows(F.slice(lanes, start, self.n_lanes))
        )

    def is_among(self, pos: Column, band_masks: Column) -> Column:
        """Check whether an in-bounds position is set in the masks from `full_positions`."""
        band, bit_index = self.banded(pos)
        return bits.has_bit(F.get(band_masks, band), bit_index)

    def count_from(self, pos: Column, band_masks: Column) -> Column:
        """Count the rows from `full_positions` that are at or below ``pos`` on the grid."""

        def count_in_band(band: Column) -> Column:
            start_bit = F.least(F.greatest(pos - band * BAND, F.lit(0)), F.lit(BAND))
            return F.bit_count(bits.shift_right(F.get(band_masks, band), start_bit))

        return self._of_bands(
            count_in_band,
            lambda counts: F.aggregate(counts, F.lit(0), lambda acc, x: acc + x),
        )

    def compacted_pos(self, pos: Column, full_row_masks: Column) -> Column:
        """Return a remaining row's position after the rows from `full_positions` are cleared."""
        return pos + self.count_from(pos, full_row_masks)


@dataclass(frozen=True)
class Board(Grid):
    """A grid whose lanes and rows each fit in one bitmask, as required for dropping pieces."""

    def __post_init__(self) -> None:
        if not (0 < self.n_pos <= BAND and 0 < self.n_lanes <= BAND):
            raise ValueError(f"a board has from 1 to {BAND} positions and lanes")

    def heights(self, lanes: Column) -> Column:
        """Return each lane's height, from the floor to the top of its highest occupied cell."""
        floor_bit = 1 << self.n_pos
        return F.transform(
            lanes,
            lambda mask: self.n_pos - bits.lowest_set_bit(mask.bitwiseOR(floor_bit)),
        )

    def compacted(self, lanes: Column, full_row_mask: Column) -> Column:
        """Clear the rows in ``full_row_mask``, shifting the rows above each one down by one."""

        def clear_row(mask: Column, pos: Column) -> Column:
            bits_above = mask.bitwiseAND(bits.single_bit_mask(pos) - 1)
            return bits.without(mask, bits.single_bit_mask(pos + 1) - 1).bitwiseOR(
                F.shiftleft(bits_above, 1)
            )

        cleared_positions = F.filter(
            self.positions(), lambda pos: bits.has_bit(full_row_mask, pos)
        )
        compacted_lanes = F.transform(
            lanes, lambda mask: F.aggregate(cleared_positions, mask, clear_row)
        )
        return F.when(full_row_mask == 0, lanes).otherwise(compacted_lanes)

    def cell_numbers(self, lanes: Column) -> Column:
        """Return the row-major indices of the occupied cells in ascending order."""

        def is_occupied(cell_index: Column) -> Column:
            pos = F.call_function("div", cell_index, F.lit(self.n_lanes))
            return bits.has_bit(F.get(lanes, cell_index % self.n_lanes), pos)

        return F.filter(
            F.sequence(F.lit(0), F.lit(self.n_pos * self.n_lanes - 1)), is_occupied
        )


BOARD = Board()
