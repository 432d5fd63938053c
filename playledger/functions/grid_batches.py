"""Vectorized per-cell operations on Arrow batches of packed grids.

Spark interprets array lambdas one element at a time. That is fine for a four-cell piece, but too
slow for requests and days with up to a hundred cells. ``bitsets`` holds a batch's ``lanes``,
indexed by row, band and lane.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playledger.functions.grid import BAND, Grid


def lanes_to_bitsets(lanes: pa.Array, grid: Grid) -> np.ndarray:
    """Convert a column of packed grids to a ``bitsets`` array."""
    return lanes.flatten().to_numpy().reshape(len(lanes), grid.n_bands, grid.n_lanes)


def as_bytes(lanes: pa.Array) -> pa.Array:
    """Serialize packed grids to binary, which Spark copies in bulk rather than per element."""
    return pa.array(
        [bitsets.values.to_numpy().astype("<i8").tobytes() for bitsets in lanes],
        pa.binary(),
    )


def bytes_to_bitsets(grids: pa.Array, grid: Grid) -> np.ndarray:
    """Deserialize a column from `as_bytes` to a ``bitsets`` array. Nulls become empty grids."""
    n_bytes = 8 * grid.n_bands * grid.n_lanes
    packed = grids.fill_null(bytes(n_bytes)).cast(pa.binary(n_bytes))
    bitsets = np.frombuffer(
        packed.buffers()[1].slice(packed.offset * n_bytes, len(packed) * n_bytes), "<i8"
    )
    return bitsets.reshape(len(packed), grid.n_bands, grid.n_lanes)


def _element_indices(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and its index within that list."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    parent_idx = np.repeat(np.arange(len(lists)), sizes)
    return parent_idx, np.arange(len(parent_idx)) - (sizes.cumsum() - sizes)[parent_idx]


def _nonzero_entries(shapes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-zero entry's shape, row and column. Shapes may be null, empty or ragged."""
    shape_rows = shapes.flatten()
    (shape_idx, i), (row_idx, j) = _element_indices(shapes), _element_indices(
        shape_rows
    )
    is_set = pc.not_equal(shape_rows.flatten(), 0).fill_null(False).to_numpy(False)
    return shape_idx[row_idx[is_set]], i[row_idx[is_set]], j[is_set]


def _first_blockers(
    bitsets: np.ndarray, row: np.ndarray, pos: np.ndarray, lane: np.ndarray, floor: int
) -> np.ndarray:
    """Return the first occupied position below each free cell, or ``floor`` if there is none."""
    blockers = np.full(len(pos), floor)
    pending = np.arange(len(pos))
    band, start_bit = np.divmod(pos.clip(0), BAND)
    while len(pending):
        bits_below = bitsets[row[pending], band, lane[pending]] >> start_bit
        nearest = (
            band * BAND + start_bit + np.bitwise_count((bits_below - 1) & ~bits_below)
        )
        blockers[pending[bits_below != 0]] = nearest[bits_below != 0]
        needs_next_band = (bits_below == 0) & (band + 1 < bitsets.shape[1])
        pending = pending[needs_next_band]
        band = band[needs_next_band] + 1
        start_bit = 0
    return blockers


def shifts_and_slacks(
    bitsets: np.ndarray,
    shapes: pa.Array,
    origins: Sequence[pa.Array],
    grid: Grid,
    shifts: Sequence[int],
) -> tuple[pa.Array, pa.Array]:
    """Return each piece's first valid shift (`Grid.fits`) and unshifted drop distance (`Grid.slack`).

    ``origins`` holds the position and lane arrays. A cell with a null lane is free only above the
    top of the grid.
    """
    row, i, j = _nonzero_entries(shapes)
    has_pos, has_lane = (origin.is_valid().to_numpy(False)[row] for origin in origins)
    origin_pos, origin_lane = (
        origin.fill_null(0).to_numpy().clip(-(2**62), 2**62) for origin in origins
    )
    pos = origin_pos[row] + i
    lane = origin_lane[row] + j
    band, bit_index = np.divmod(pos.clip(0, grid.n_pos - 1), BAND)
    is_above_top = pos < 0
    is_above_floor = has_pos & (pos < grid.n_pos)

    selected_shifts = np.zeros(len(bitsets), np.int32)
    is_rejected = np.ones(len(bitsets), bool)
    for shift in shifts:
        shifted_lane = (lane + shift).clip(0, grid.n_lanes - 1)
        is_empty = is_above_top | (
            bitsets[row, band, shifted_lane] >> bit_index & 1 == 0
        )
        is_free = is_above_floor & np.where(
            has_lane, (shifted_lane == lane + shift) & is_empty, is_above_top
        )
        fits = np.bincount(row[~is_free], minlength=len(bitsets)) == 0
        selected_shifts[is_rejected & fits] = shift
        is_rejected &= ~fits

    fits_unshifted = (~is_rejected & (selected_shifts == 0))[row]
    blockers = np.full(len(pos), grid.n_pos)
    needs_search = fits_unshifted & has_lane
    blockers[needs_search] = _first_blockers(
        bitsets, row[needs_search], pos[needs_search], lane[needs_search], grid.n_pos
    )
    int64_max = np.iinfo(np.int64).max
    drop_distances = np.full(len(bitsets), int64_max)
    np.minimum.at(
        drop_distances, row[fits_unshifted], (blockers - pos - 1)[fits_unshifted]
    )
    return pa.array(selected_shifts, mask=is_rejected), pa.array(
        drop_distances, mask=drop_distances == int64_max
    )


def occupancy(bitsets: np.ndarray, grid: Grid) -> np.ndarray:
    """Unpack ``bitsets`` into a boolean occupancy array indexed by row, position and lane."""
    byte_view = bitsets.astype("<i8")[..., None].view(np.uint8)
    cell_bits = np.unpackbits(byte_view, axis=-1, count=BAND, bitorder="little")
    return (
        cell_bits.swapaxes(2, 3).reshape(len(bitsets), -1, grid.n_lanes)[
            :, : grid.n_pos
        ]
        > 0
    )


def lane_lists(cell_mask: np.ndarray) -> pa.Array:
    """Return the lane indices selected by ``cell_mask`` for each row and position."""
    lane_idx = np.broadcast_to(
        np.arange(cell_mask.shape[2], dtype=np.int32), cell_mask.shape
    )
    return pa.ListArray.from_arrays(
        np.append(0, cell_mask.sum(axis=2).cumsum()), lane_idx[cell_mask]
    )
