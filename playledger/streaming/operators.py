"""Streaming DataFrame operators for take-until, attempt numbering, accrual and idle timeouts.

The input must have a watermark: use the ``on_time`` rows of `screen`, or call ``withWatermark`` on
the first column of ``order``. Rows are deduplicated on ``keys`` and ``order``, and null conditions
are treated as false. Results use the ``append`` output mode and are emitted once the watermark
has passed their rows. All state is stored in the query's checkpoint.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.clock import MICROSECOND
from playledger.functions.tiers import ScoringScheme, non_negative
from playledger.streaming import steps
from playledger.streaming.arrivals import EVENT_TIME, EventTime
from playledger.streaming.ordered import (
    OWNER,
    ROW,
    TIME,
    Rows,
    StatefulRule,
    State,
    flag,
    in_order,
)

SLICE_LENGTH = timedelta(seconds=10)


def apply_rule(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: StatefulRule,
    shards: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply a rule to the deduplicated stream and append its outputs to the rows it emits.

    If ``keep`` is set, only the keys and those columns are sent to Python, buffered and returned.
    """
    projected_df = stream.select(*dict.fromkeys([*keys, *keep])) if keep else stream
    columns = projected_df.drop(EVENT_TIME, *rule.outputs).columns
    payload_cols = [name for name in columns if name not in keys]
    result_df = in_order(
        stream, keys, order[1:], rule, payload_cols, shards, distinct=True
    )
    return result_df.select(*columns, *rule.outputs)


def stream_take_until(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stop: Column,
    inclusive: bool = False,
    shards: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Emit each key's rows up to its first ``stop`` row, and drop all later rows for that key.

    The stop row itself is emitted only if ``inclusive``. The observed metrics ``cut`` report
    emitted and dropped rows as ``n_passed`` and ``n_cut``. A key with multiple ``shards`` is
    distributed over that many tasks, with only its stop rows replicated; see `find_hot_keys`.
    Set ``keep`` to the required non-key columns to improve throughput.
    """

    def advance(state: State, rows: Rows, watermark: int) -> Rows:
        is_taken = steps.grouped_take_until_mask(
            state, rows[OWNER], rows["stop"], inclusive
        )
        return {ROW: rows[ROW], "_taken": is_taken.astype(int)}

    rule = StatefulRule(
        {"stop": flag(stop)},
        steps.INITIAL_TAKE_UNTIL_STATE,
        ["_taken"],
        advance,
        changes=stop,
        together=True,
    )
    taken = F.col("_taken") > 0
    metrics = F.count_if(taken).alias("n_passed"), F.count_if(~taken).alias("n_cut")
    flagged_df = apply_rule(stream, keys, order, rule, shards, keep)
    return flagged_df.observe("cut", *metrics).where(taken).drop("_taken")


def stream_tries(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    is_success: Column,
    shards: Column | None = None,
) -> DataFrame:
    """Number each key's rows as ``try_no`` through its first success, and drop all later rows.

    Time slices are assigned round-robin to a key's ``shards``, which exchange only two counts per
    slice.
    """

    def advance(state: State, rows: Rows, watermark: int) -> Rows:
        is_taken = steps.take_until_mask(state, rows["n_ok"], inclusive=True)
        try_no = steps.running_sum(state, "n_tries", rows["n_rows"][is_taken])
        return {ROW: rows[ROW][is_taken], "try_no": try_no}

    inputs = {"n_rows": F.lit(1).cast("long"), "n_ok": flag(is_success)}
    rule = StatefulRule(
        inputs,
        steps.INITIAL_TAKE_UNTIL_STATE | {"n_tries": 0},
        ["try_no"],
        advance,
        sums=list(inputs),
    )
    return apply_rule(stream, keys, order, rule, shards)


def accrual_inputs(units: Column, stop: Column, reset: Column) -> dict[str, Column]:
    """Build the input columns for `steps.accrue`. Null and negative units are treated as zero."""
    return {"units": non_negative(units), "stop": flag(stop), "reset": flag(reset)}


def stream_accrual(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    units: Column,
    scheme: ScoringScheme,
    stop: Column,
    reset: Column,
    shards: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add ``session_no, counted, total_units, points, tier, interval_ms`` as of each row.

    A reset zeroes the totals, and a stop freezes them until the next reset. Stops, resets and rows
    that accrue units or points are replicated to all of a key's ``shards``. Set ``keep`` to the
    required non-key columns to reduce memory usage.
    """

    def advance(state: State, rows: Rows, watermark: int) -> Rows:
        totals = steps.accrue(state, rows["units"], rows["stop"], rows["reset"], scheme)
        return {ROW: rows[ROW], **totals}

    inputs = accrual_inputs(units, stop, reset)
    changes_state = (
        stop | reset | (inputs["units"] > 0) | (scheme.rate(inputs["units"]) != 0)
    )
    outputs = ["session_no", "counted", "total_units", "points"]
    rule = StatefulRule(
        inputs, steps.INITIAL_ACCRUAL_STATE, outputs, advance, changes=changes_state
    )
    derived_cols = {
        "counted": F.col("counted") > 0,
        **scheme.standing(F.col("total_units")),
    }
    return apply_rule(stream, keys, order, rule, shards, keep).withColumns(derived_cols)


def _duration(micros: Column) -> Column:
    seconds = micros.cast("decimal(18,0)") / 1_000_000
    return F.make_interval(secs=seconds.cast("decimal(18,6)"))


def stream_idle_timeouts(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    gap: timedelta,
    slice_length: timedelta = SLICE_LENGTH,
    busy: Column | bool = True,
) -> DataFrame:
    """Emit ``keys, fired_at, n_events`` whenever a key has been idle for longer than ``gap``.

    ``busy`` selects the hot keys (all keys by default). These are partitioned by time slice, at the
    cost of one state entry per pending row. Rows of other keys go to a compressed reorder buffer.
    A ``busy`` condition must depend only on the keys and must not change for a given checkpoint.
    """
    if min(gap, slice_length) < MICROSECOND:
        raise ValueError("the gap and the slice length must be positive")
    if busy is True:
        return _sliced_idle_timeouts(stream, keys, order, gap, slice_length)
    if busy is False:
        return _ordered_idle_timeouts(stream, keys, order, gap)
    is_hot_key = busy.eqNullSafe(True)
    sliced_df = _sliced_idle_timeouts(
        stream.where(is_hot_key), keys, order, gap, slice_length
    )
    return _ordered_idle_timeouts(
        stream.where(~is_hot_key), keys, order, gap
    ).unionByName(sliced_df)


def _ordered_idle_timeouts(
    stream: DataFrame, keys: Sequence[str], order: Sequence[str], gap: timedelta
) -> DataFrame:
    def advance(state: State, rows: Rows, watermark: int) -> Rows:
        return steps.close_bursts(
            state, rows[TIME], watermark, gap // MICROSECOND, {}, {}
        )

    rule = StatefulRule(
        {},
        steps.initial_burst_state(),
        ["fired_at", "n_events"],
        advance,
        steps.burst_due,
    )
    fired_at = EventTime.of(stream).restored(
        F.col("fired_at"), stream.schema[order[0]].dataType
    )
    return in_order(stream, keys, order[1:], rule, distinct=True).withColumn(
        "fired_at", fired_at
    )


def _sliced_idle_timeouts(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    gap: timedelta,
    slice_length: timedelta,
) -> DataFrame:
    """Compute idle timeouts with two-stage sessionization, which scales to keys of any size.

    Session windows are first computed per key and time slice, so hot keys do not cause skew. At
    most two sessions per slice are close enough to its boundaries to extend past them. Only those
    are merged across slices, in a second session window. They must wait for the next slice, so
    their timeouts are emitted up to two slices later than the others.
    """
    event_time = EventTime.of(stream)
    time_type = stream.schema[order[0]].dataType
    gap_us = gap // MICROSECOND
    slice_us = slice_length // MICROSECOND
    session_gap_us = min(gap_us, slice_us)
    time_us = event_time.micros
    slice_sessions_df = (
        stream.dropDuplicatesWithinWatermark([*keys, *order])
        .withColumn("_slice", time_us - F.pmod(time_us, slice_us))
        .groupBy(
            *keys,
            "_slice",
            F.session_window(event_time.field.name, f"{session_gap_us} microseconds"),
        )
        .agg(
            F.min(time_us).alias("_first"),
            F.max(time_us + gap_us).alias("_fires"),
            F.count("*"),
        )
    )
    start_us = F.col("_first")
    timeout_us = F.col("_fires")
    slice_start = F.col("_slice")
    is_complete = (start_us - gap_us >= slice_start) & (
        timeout_us < slice_start + slice_us
    )
    window_start = F.timestamp_micros(
        start_us + F.when(is_complete, 0).otherwise(slice_us + session_gap_us)
    )
    partial_sessions_df = slice_sessions_df.select(
        *keys,
        F.when(is_complete, start_us).alias("_alone"),
        event_time.derived(window_start, "_opens"),
        start_us,
        timeout_us,
        slice_sessions_df[-1].alias("_size"),
    )
    grouped = partial_sessions_df.groupBy(
        *keys, "_alone", F.session_window("_opens", _duration(timeout_us - start_us))
    )
    fired_at = event_time.restored(F.max(timeout_us), time_type).alias("fired_at")
    sessions_df = grouped.agg(fired_at, F.sum("_size").alias("n_events"))
    return sessions_df.select(*keys, "fired_at", "n_events")
