"""Interval maps that apply a sequence of changes to every balance from 0 to a limit.

A single change has two pieces: the balances where it is applied and those where it is rejected.
Adjacent maps are composed pairwise in vectorized rounds until one remains. In general no compact
representation exists, because greedy rejection can encode any circuit. Composition therefore stops
before exceeding a fixed number of pieces per change, leaving several maps to apply in sequence.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from playledger.plans.intervals import UNBOUNDED, IntervalMap

_MAX_PIECES_PER_CHANGE = 3

# A change with more tries than this gets its own map instead of being unrolled.
_MAX_UNROLLED_TRIES = 4


class _Pieces(NamedTuple):
    """Pieces of maps that each cover all balances, sorted by ``owners`` (map index) and ``starts``."""

    owners: np.ndarray
    starts: np.ndarray
    shifts: np.ndarray
    totals: np.ndarray

    def chosen(self, indexer: np.ndarray) -> "_Pieces":
        return _Pieces(*(column[indexer] for column in self))


def _single_change_maps(changes: np.ndarray, n_balances: int) -> _Pieces:
    """Build one map per change, padding with identity maps up to a power of two."""
    n_maps = 1 << max(len(changes) - 1, 0).bit_length()
    padded = np.zeros(n_maps, np.int64 if n_maps * n_balances < 2**62 else object)
    padded[: len(changes)] = changes.clip(-n_balances, n_balances)
    shifts = np.column_stack([np.maximum(padded, 0), np.minimum(padded, 0)]).ravel()
    breakpoints = np.where(padded < 0, -padded, n_balances - padded)
    edges = np.column_stack(
        [np.zeros_like(breakpoints), breakpoints, np.full_like(breakpoints, n_balances)]
    )
    starts = edges[:, :2].ravel()
    ends = edges[:, 1:].ravel()
    pieces = _Pieces(
        np.arange(n_maps).repeat(2), starts, shifts, (shifts != 0).astype(np.int64)
    )
    return pieces.chosen(starts < ends)


def _compose_pairwise(
    pieces: _Pieces, n_balances: int, max_pieces: int
) -> _Pieces | None:
    """Compose each even-indexed map with the next, or return None if that exceeds ``max_pieces``.

    Each piece is split where its image crosses a breakpoint of the next map.
    """
    left, right = (pieces.chosen(pieces.owners % 2 == parity) for parity in (0, 1))
    is_last = np.diff(left.owners, append=-1) != 0
    ends = np.where(is_last, n_balances, np.roll(left.starts, -1))
    right_offsets, left_offsets = (
        p.owners.astype(p.starts.dtype) // 2 * n_balances for p in (right, left)
    )
    breakpoints = right_offsets + right.starts
    image_offsets = left_offsets + left.shifts
    first_overlap = (
        np.searchsorted(breakpoints, image_offsets + left.starts, "right") - 1
    )
    n_overlaps = np.searchsorted(breakpoints, image_offsets + ends) - first_overlap
    if n_overlaps.sum() > max_pieces:
        return None

    before = left.chosen(np.arange(len(n_overlaps)).repeat(n_overlaps))
    after = right.chosen(
        (first_overlap - n_overlaps.cumsum() + n_overlaps).repeat(n_overlaps)
        + np.arange(n_overlaps.sum())
    )
    starts = np.maximum(before.starts, after.starts - before.shifts)
    shifts = before.shifts + after.shifts
    totals = before.totals + after.totals
    is_new_piece = (
        (starts == 0) | (shifts != np.roll(shifts, 1)) | (totals != np.roll(totals, 1))
    )
    return _Pieces(before.owners // 2, starts, shifts, totals).chosen(is_new_piece)


def _compose_changes(changes: np.ndarray, n_balances: int) -> Iterator[IntervalMap]:
    pieces = _single_change_maps(changes, n_balances)
    max_pieces = _MAX_PIECES_PER_CHANGE * len(changes)
    while pieces.owners[-1] and (
        composed := _compose_pairwise(pieces, n_balances, max_pieces)
    ):
        pieces = composed
    table = np.array(
        [pieces.starts, pieces.starts + pieces.shifts, pieces.totals], np.int64
    )
    return (
        IntervalMap(*part)
        for part in np.hsplit(table, np.flatnonzero(table[0] == 0)[1:])
    )


def _repeated_change_map(change: int, tries: int, n_balances: int) -> IntervalMap:
    """Build a map that applies ``change`` up to ``tries`` times while the balance stays in bounds."""
    magnitude = min(abs(change), n_balances)
    max_repeats = min(tries, (n_balances - 1) // magnitude + 1)
    if change < 0:
        pieces = (0, 0, 0, magnitude, 1), (
            max_repeats * magnitude,
            0,
            max_repeats,
            UNBOUNDED,
            0,
        )
    else:
        periodic_start = n_balances - max_repeats * magnitude
        linear_start = min(0, periodic_start - 1)
        pieces = (
            (
                linear_start,
                linear_start + max_repeats * magnitude,
                max_repeats,
                UNBOUNDED,
                0,
            ),
            (periodic_start, n_balances - magnitude, max_repeats - 1, magnitude, -1),
        )
    return IntervalMap(*np.array(pieces, np.int64).T)


def balance_maps(
    changes: np.ndarray, tries: np.ndarray, limit: int
) -> Iterator[IntervalMap]:
    """Yield interval maps for ``changes`` whose totals count the non-zero changes applied."""
    tries, start = tries * (changes != 0), 0
    for end in [*np.flatnonzero(tries > _MAX_UNROLLED_TRIES), len(tries)]:
        if start < end:
            yield from _compose_changes(
                changes[start:end].repeat(tries[start:end]), limit + 1
            )
        if (start := end + 1) <= len(tries):
            yield _repeated_change_map(int(changes[end]), int(tries[end]), limit + 1)
