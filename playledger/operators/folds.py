"""Stateful folds in which each step depends on the previous result, ruling out a cumulative sum."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.tiers import non_negative
from playledger.operators.sequences import holds
from playledger.plans.balances import balance_maps
from playledger.plans.fold import CLOSES, ENTRY, StateMachine, fold, sort_into_runs
from playledger.plans.intervals import UNBOUNDED, IntervalMap, chain_interval_maps
from playledger.plans.skew import broadcast_join_bounded
from playledger.plans.tabulated import (
    FoldRule,
    Runs,
    fold_totals,
    iter_run_blocks,
    fold_stepwise,
)
from playledger.plans.timeline import COPIES, SLICE, Timeline
from playledger.plans.timers import Timers, breakpoints

# Above this many possible balances, slices are summarised by interval maps instead of tabulated.
_MAX_TABULATED_BALANCES = 1_024

_TIMER_INPUTS = ("_added", "_limit", "_resets")


def _light_key_timeline(timeline: Timeline) -> Timeline:
    return Timeline(timeline.keys, timeline.order, timeline.light)


def _tabulated_balance(
    changes: Timeline, initial_balance: int, balance_range: range
) -> DataFrame:
    def fold_runs(runs: Runs, initial_states: np.ndarray) -> tuple[np.ndarray, ...]:
        delta = runs.column("_change")
        attempts = runs.column("_tries")
        bound = np.where(delta > 0, balance_range[-1], balance_range[0])
        divisor = np.where(delta == 0, 1, delta)
        min_applied = np.where(delta == 0, attempts, 0)

        def apply_delta(
            balance: np.ndarray, idx: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            applied = np.clip(
                (bound[idx] - balance) // divisor[idx], min_applied[idx], attempts[idx]
            )
            return balance + delta[idx] * applied, applied

        final_states, n_applied = fold_stepwise(
            apply_delta, balance_range, runs, initial_states
        )
        return (
            final_states,
            n_applied,
            np.add.reduceat(attempts, runs.bounds[:-1])[:, None] - n_applied,
        )

    rule = FoldRule(
        fold_runs, ["_change", "_tries"], ["n_applied", "n_refused"], balance_range
    )
    return fold_totals(changes, rule, F.lit(initial_balance))


def _wide_range_balance(
    changes: Timeline, initial_balance: int, low: int, high: int
) -> DataFrame:
    def apply_delta(balance: int, delta: int, attempts: int) -> tuple[int, int]:
        bound = high if delta > 0 else low
        applied = min((bound - balance) // delta, attempts) if delta else attempts
        return balance + delta * applied, applied

    keys = changes.keys
    input_cols = ["_change", "_tries"]
    attempts = F.col("_tries")
    steps = fold(
        _light_key_timeline(changes),
        StateMachine(apply_delta, input_cols),
        F.lit(initial_balance).cast("long"),
        input_cols,
    )
    partials = steps.select(*keys, "final_state", "outcome", attempts)
    if changes.heavy is not None:
        summarise = partial(balance_maps, limit=high - low)
        slices = chain_interval_maps(
            changes, input_cols, summarise, F.lit(initial_balance - low)
        )
        partials = partials.union(
            slices.select(*keys, F.col("final_state") + low, "total", F.lit(0))
        )
        n_zero_deltas = F.when(F.col("_change") == 0, attempts)
        partials = partials.union(
            changes.heavy.select(*keys, F.lit(None), n_zero_deltas, attempts)
        )
    n_applied = F.sum("outcome")
    return partials.groupBy(*keys).agg(
        F.max("final_state"), n_applied, F.sum(attempts) - n_applied
    )


def bounded_balance(
    timeline: Timeline, delta: Column, initial_balance: int, low: int, high: int
) -> DataFrame:
    """Apply each key's deltas in order, rejecting any that take the balance outside ``low..high``.

    Returns the keys with ``balance``, ``n_applied`` and ``n_refused``. Deltas are never partially
    applied. A null ``delta`` is skipped and not counted. If the timeline counts duplicates, each
    duplicate is a separate delta.
    """
    if not low <= initial_balance <= high:
        raise ValueError(
            f"the opening balance {initial_balance} is outside {low}..{high}"
        )
    n_copies = F.col(COPIES) if COPIES in timeline.light.columns else F.lit(1)
    changes = timeline.with_columns(
        _change=F.coalesce(delta.cast("long"), F.lit(0)),
        _tries=F.when(delta.isNull(), 0).otherwise(n_copies).cast("long"),
    )
    if high - low < _MAX_TABULATED_BALANCES:
        results = _tabulated_balance(changes, initial_balance, range(low, high + 1))
    else:
        results = _wide_range_balance(changes, initial_balance, low, high)
    return results.toDF(*timeline.keys, "balance", "n_applied", "n_refused")


def _build_timers(runs: Runs, initial_states: np.ndarray) -> Timers:
    return Timers(*map(runs.column, _TIMER_INPUTS), runs.bounds, initial_states)


def _breakpoint_table(*inputs: np.ndarray) -> list[IntervalMap]:
    """Build an interval map over a timer's initial states.

    There is one interval for each row at which the timer can first be cleared, plus one if it can
    finish without being cleared.
    """
    initial_states = breakpoints(*inputs)
    timers = Timers(*inputs, np.array([0, len(inputs[0])]), initial_states[None])
    [residuals], [n_triggers] = timers.totals()
    return [
        IntervalMap(
            initial_states,
            residuals,
            n_triggers,
            np.where(timers.is_emptied[0], 1, UNBOUNDED),
        )
    ]


def _with_timer_inputs(
    timeline: Timeline, amount: Column, threshold: Column, reset: Column
) -> Timeline:
    limit = threshold.cast("long")
    return timeline.with_columns(
        _added=non_negative(amount), _limit=limit, _resets=holds(reset)
    )


def _compute_triggers(
    df: DataFrame, run_keys: list[str], order_by: list[str], keep: list[str]
) -> DataFrame:
    """Compute the `run_timer` output for runs whose initial states are known."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried_state = None
        for runs in iter_run_blocks(batches):
            initial_states = runs.column(ENTRY)[runs.bounds[:-1], None]
            is_run_end = runs.column(CLOSES)
            if carried_state is not None:
                initial_states[0] = carried_state
            trigger_totals, residuals = _build_timers(runs, initial_states).trace()
            carried_state = residuals[-1] if runs.goes_on else None
            yield from (
                runs.rows.select(keep)
                .append_column(
                    "fired_with", pa.array(trigger_totals, mask=trigger_totals == 0)
                )
                .append_column("residual", pa.array(residuals, mask=~is_run_end))
                .filter(is_run_end | (trigger_totals > 0))
                .to_batches()
            )

    result_cols = (
        F.lit(None).cast("long").alias(name) for name in ("fired_with", "residual")
    )
    sorted_df = sort_into_runs(
        df, run_keys, order_by, [*keep, "_added", "_limit", "_resets"]
    )
    return sorted_df.mapInArrow(process_batches, df.select(*keep, *result_cols).schema)


def run_timer(
    timeline: Timeline,
    amount: Column,
    threshold: Column,
    reset: Column,
    initial_value: Column | int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Accumulate ``amount`` per key and fire whenever the total reaches the row's ``threshold``.

    Firing discards the overshoot. A reset row clears the timer after its amount is added, so it
    never fires. Thresholds must be positive and can be arbitrarily large. Returns the keys and
    ``keep`` columns for each row that fires, with the total in ``fired_with``, and for each key's
    last row, with the timer's remaining value in ``residual``.
    """
    keys = list(timeline.keys)
    order_by = list(timeline.order)
    initial_state = F.lit(initial_value).cast("long")
    timer_inputs = _with_timer_inputs(timeline, amount, threshold, reset)
    light_triggers = _compute_triggers(
        timer_inputs.light.withColumn(ENTRY, initial_state),
        keys,
        order_by,
        [*keys, *keep],
    )
    if timer_inputs.heavy is None:
        return light_triggers
    slices = chain_interval_maps(
        timer_inputs, _TIMER_INPUTS, _breakpoint_table, initial_state
    ).drop("total")
    heavy_with_state = broadcast_join_bounded(
        timer_inputs.heavy, slices, [*keys, SLICE], "left"
    )
    heavy_triggers = _compute_triggers(
        heavy_with_state, [*keys, SLICE], order_by, [*keys, *keep, "final_state"]
    )
    final_residual = F.when(F.col("residual").isNotNull(), F.col("final_state"))
    heavy_triggers = heavy_triggers.withColumn("residual", final_residual).drop(
        "final_state"
    )
    return light_triggers.union(
        heavy_triggers.dropna(how="all", subset=["fired_with", "residual"])
    )


def threshold_triggers(
    timeline: Timeline, amount: Column, threshold: int, reset: Column
) -> DataFrame:
    """Return ``n_triggers`` and final ``residual`` per key for `run_timer` at a fixed threshold."""
    if threshold < 1:
        raise ValueError("the threshold must be positive")
    keys = timeline.keys
    timer_inputs = _with_timer_inputs(timeline, amount, F.lit(threshold), reset)
    rule = FoldRule(
        lambda *args: _build_timers(*args).totals(),
        _TIMER_INPUTS,
        ["total"],
        range(threshold),
    )
    totals = fold_totals(_light_key_timeline(timer_inputs), rule, F.lit(0))
    if timer_inputs.heavy is not None:
        slices = chain_interval_maps(
            timer_inputs, _TIMER_INPUTS, _breakpoint_table, F.lit(0)
        )
        totals = totals.union(
            slices.groupBy(*keys).agg(F.max("final_state"), F.sum("total"))
        )
    return totals.select(*keys, "total", "final_state").toDF(
        *keys, "n_triggers", "residual"
    )
