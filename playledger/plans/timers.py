"""Vectorized timers that accumulate per-row increments and are cleared on reaching a limit."""

from collections.abc import Iterator

import numpy as np


class Timers:
    """Finds the rows where each run's timer is cleared, by binary search over a cumulative sum.

    Run ``r`` covers the rows from ``offsets[r]`` up to ``offsets[r + 1]`` and is evaluated for
    each initial value in ``entries[r]``. A reset is treated as an increment equal to the limit,
    which clears the timer without firing it.
    """

    def __init__(
        self,
        increments: np.ndarray,
        limits: np.ndarray,
        resets: np.ndarray,
        offsets: np.ndarray,
        entries: np.ndarray,
    ) -> None:
        effective = _effective_increments(increments, limits, resets)
        self._fires = ~resets
        self._overshoot = increments - effective
        self._firsts = offsets[:-1]
        self._ends = offsets[1:, None]
        self._owners = np.repeat(np.arange(len(entries)), np.diff(offsets))
        # Pad the cumulative sum between runs so that no initial value overlaps the previous run.
        padded = effective.copy()
        padded[self._firsts[1:]] += entries.max()
        self._sums = _overflow_safe_cumsum(padded)
        self._origins = (self._sums - effective)[self._firsts, None] - entries
        search_keys = np.maximum.accumulate(self._sums - limits)
        self._first = np.searchsorted(search_keys, self._origins)
        next_idx = np.searchsorted(search_keys, self._sums)
        self._next = np.where(
            next_idx < self._ends[self._owners, 0], next_idx, np.arange(len(next_idx))
        )

    def _leaps(self) -> Iterator[np.ndarray]:
        """Yield binary lifting tables: each row's 1st, 2nd, 4th... next clear, or the last one."""
        jump, doubled = None, self._next
        while not np.array_equal(jump, doubled):
            jump, doubled = doubled, doubled[doubled]
            yield jump

    @property
    def is_emptied(self) -> np.ndarray:
        """For each initial value, whether the timer is ever cleared, which discards that value."""
        return self._first < self._ends

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the residual and the trigger count for each initial value."""
        counts = (
            self._fires[self._next] & (self._next > np.arange(len(self._next)))
        ).astype(int)
        for jump in self._leaps():
            counts += counts[jump]
        first_idx = np.minimum(self._first, self._ends - 1)
        baselines = np.where(
            self.is_emptied, self._sums[jump[first_idx]], self._origins
        )
        residuals = (self._sums[self._ends - 1] - baselines).astype(np.int64)
        return residuals, self.is_emptied * (self._fires + counts)[first_idx]

    def trace(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's timer value on firing (0 if it did not fire) and its residual.

        Requires exactly one initial value per run.
        """
        is_cleared = np.zeros(len(self._sums), bool)
        is_cleared[self._first[self.is_emptied]] = True
        for jump in self._leaps():
            is_cleared[jump[is_cleared]] = True
        candidate_baselines = np.where(
            is_cleared, self._sums, self._origins[self._owners, 0]
        )
        baselines = np.maximum.accumulate(candidate_baselines)
        prev_baselines = np.roll(baselines, 1)
        prev_baselines[self._firsts] = self._origins[:, 0]
        fired_totals = (is_cleared & self._fires) * (
            self._sums - prev_baselines + self._overshoot
        )
        return fired_totals.astype(np.int64), (self._sums - baselines).astype(np.int64)


def _effective_increments(
    values: np.ndarray, limits: np.ndarray, resets: np.ndarray
) -> np.ndarray:
    return np.where(resets, limits, np.minimum(values, limits))


def _overflow_safe_cumsum(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sum, using Python integers if int64 could overflow."""
    return values.cumsum(dtype=np.int64 if values.sum(dtype=float) < 2**62 else object)


def breakpoints(
    increments: np.ndarray, limits: np.ndarray, resets: np.ndarray
) -> np.ndarray:
    """Return the initial values, ascending from 0, at which a run's first cleared row changes.

    All initial values between consecutive breakpoints clear the timer on the same rows. There is
    at most one breakpoint per row, however large the limits are.
    """
    remaining = limits - _overflow_safe_cumsum(
        _effective_increments(increments, limits, resets)
    )
    return np.union1d(
        [0], np.maximum(np.minimum.accumulate(remaining), 0).astype(np.int64)
    )
