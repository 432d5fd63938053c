"""Exact nearest-neighbor search in the Walsh-Hadamard domain, using only integer arithmetic.

A transform of length ``m`` scales every squared distance by exactly ``m``. Each coefficient adds a
squared term, so a partial sum is a lower bound, and an entry whose bound exceeds the full distance
to another entry can be pruned. Arrays of Python integers are also supported.
"""

import numpy as np


def padded_width(width: int) -> int:
    """Return the smallest power of two that is at least ``width``."""
    return 1 << max(width - 1, 0).bit_length()


def _fast_walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    n_rows, width = rows.shape
    for stage in range(width.bit_length() - 1):
        first, second = rows.reshape(
            n_rows, width >> stage + 1, 2, 1 << stage
        ).transpose(2, 0, 1, 3)
        rows = np.stack([first + second, first - second], axis=2)
    return rows.reshape(n_rows, width)


def _sequency_order(width: int) -> list[int]:
    """Return each sequency's index in `_fast_walsh_hadamard` output: its bit-reversed Gray code."""
    n_bits = width.bit_length() - 1
    return [
        int(f"{sequency ^ sequency >> 1:0{n_bits}b}"[::-1], 2)
        for sequency in range(width)
    ]


def transform(rows: np.ndarray) -> np.ndarray:
    """Return the Walsh-Hadamard coefficients of zero-padded rows, in ascending sequency order."""
    padded = np.zeros((len(rows), padded_width(rows.shape[1])), rows.dtype)
    padded[:, : rows.shape[1]] = rows
    return _fast_walsh_hadamard(padded)[:, _sequency_order(padded.shape[1])]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each part's nearest entry index (the lowest on ties) and its squared distance."""
    parts, entries = transform(parts).T.copy(), transform(entries).T.copy()
    width, n_parts = parts.shape
    n_leading = min(width, max(2, width // 8))
    distances = sum(
        (parts[dim, :, None] - entries[dim]) ** 2 for dim in range(n_leading)
    )
    upper_bounds = ((parts - entries[:, distances.argmin(axis=1)]) ** 2).sum(axis=0)

    part_idx, entry_idx = np.nonzero(distances <= upper_bounds[:, None])
    distances = distances[part_idx, entry_idx]
    for dim in range(n_leading, width):
        distances += (parts[dim, part_idx] - entries[dim, entry_idx]) ** 2
        unpruned = np.flatnonzero(distances <= upper_bounds[part_idx])
        part_idx = part_idx[unpruned]
        entry_idx = entry_idx[unpruned]
        distances = distances[unpruned]

    all_part_idx = np.arange(n_parts)
    min_distances = np.minimum.reduceat(
        distances, np.searchsorted(part_idx, all_part_idx)
    )
    best = np.flatnonzero(distances == min_distances[part_idx])
    return (
        entry_idx[best[np.searchsorted(part_idx[best], all_part_idx)]],
        min_distances // width,
    )
