"""Stateful steps that process one key's sorted rows, resuming from its Spark-managed state.

Each step takes arrays, which may be empty, and updates its own state fields. A query can have
only one stateful function, so steps are chained inside a single `StatefulRule`.
"""

import numpy as np

from playledger.functions.tiers import ScoringScheme
from playledger.streaming.ordered import Rows, State

# Initial state fields for each step.
INITIAL_TAKE_UNTIL_STATE = {"closed": 0}
INITIAL_ACCRUAL_STATE = {"session_no": 0, "frozen": 0, "total_units": 0, "points": 0}


def running_sum(
    state: State, field: str, values: np.ndarray, is_reset: np.ndarray | int = 0
) -> np.ndarray:
    """Return the running sum, restarting at each reset, and save its last value in ``field``."""
    sums = np.cumsum(np.append(state[field], values))
    last_reset = np.maximum.accumulate(is_reset * np.arange(1, len(sums)))
    sums[1:] -= np.append(0, sums)[last_reset]
    state[field] = sums[-1]
    return sums[1:]


def take_until_mask(state: State, is_stop: np.ndarray, inclusive: bool) -> np.ndarray:
    """Flag rows before the key's first stop across all batches, and that stop if ``inclusive``."""
    return running_sum(state, "closed", is_stop) == inclusive * is_stop


def grouped_take_until_mask(
    state: State, key_index: np.ndarray, is_stop: np.ndarray, inclusive: bool
) -> np.ndarray:
    """Compute `take_until_mask` for a `StatefulRule` that processes multiple keys at once."""
    prior_stops = state["closed"]
    n_stops = np.bincount(key_index[is_stop > 0], minlength=len(prior_stops))
    preceding_key_stops = n_stops.cumsum() - n_stops
    state["closed"] = prior_stops + n_stops
    return (
        is_stop.cumsum() + (prior_stops - preceding_key_stops)[key_index]
        == inclusive * is_stop
    )


def accrue(
    state: State,
    units: np.ndarray,
    is_stop: np.ndarray,
    is_reset: np.ndarray,
    scheme: ScoringScheme,
) -> Rows:
    """Return ``session_no, counted, total_units, points`` as of each row.

    A reset zeroes the totals, and after a stop no row is counted until the next reset.
    """
    is_counted = running_sum(state, "frozen", is_stop, is_reset) == is_stop
    added_units = units * is_counted
    total_units = running_sum(state, "total_units", added_units, is_reset)
    rate = sum(points * (units == count) for count, points in scheme.rates.items())
    earned_points = (
        is_counted * rate * ((total_units - added_units) // scheme.tier_size + 1)
    )
    return {
        "session_no": running_sum(state, "session_no", is_reset),
        "counted": is_counted.astype(int),
        "total_units": total_units,
        "points": running_sum(state, "points", earned_points, is_reset),
    }


def initial_burst_state(*columns: str) -> State:
    """Return the initial `close_bursts` state for the names in ``sum_cols`` and ``last_cols``."""
    return {f"burst_{name}": 0 for name in ("fired_at", "n_events", *columns)}


def burst_due(state: State) -> int | None:
    """Return when the open burst times out if no more rows arrive, or None if none is open."""
    return state["burst_fired_at"] if state["burst_n_events"] else None


def close_bursts(
    state: State, times: np.ndarray, now: int, gap: int, sum_cols: Rows, last_cols: Rows
) -> Rows:
    """Sessionize rows and return the bursts closed by inactivity longer than ``gap``.

    Each burst has ``fired_at``, ``n_events``, the totals of ``sum_cols`` and the last values of
    ``last_cols``. A burst that is still open stays in the state and is prepended on the next call.
    """
    sum_cols, last_cols = {"n_events": np.ones_like(times), **sum_cols}, {
        "fired_at": times + gap,
        **last_cols,
    }
    rows = sum_cols | last_cols
    if burst_due(state) is not None:
        rows = {
            name: np.append(state[f"burst_{name}"], values)
            for name, values in rows.items()
        }
    deadlines = rows["fired_at"]
    end_indices = np.append(
        np.flatnonzero(np.diff(deadlines) > gap), len(deadlines) - 1
    )
    bursts = {
        name: np.diff(rows[name].cumsum()[end_indices], prepend=0) for name in sum_cols
    }
    bursts |= {name: rows[name][end_indices] for name in last_cols}
    is_open = int(deadlines[-1] > now)
    state |= {f"burst_{name}": is_open * values[-1] for name, values in bursts.items()}
    return {
        name: values[: len(end_indices) - is_open] for name, values in bursts.items()
    }
