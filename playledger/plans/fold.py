"""Ordered folds in which each step depends on the result of the previous step.

Window functions cannot express these folds, so Spark sorts the rows and streams them through a
step function in Arrow batches; memory use does not grow with the number of rows per key. The state
is arbitrary, so it must be passed sequentially between the slices of a heavy key. For integer
states, `tabulated` and `intervals` fold all slices in parallel without a call per row. For integer
array states, each step is vectorized across all keys in a batch.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.plans.skew import broadcast_join_bounded
from playledger.plans.timeline import SLICE, Timeline
from playledger.sources import filesystem
from playledger.sources.scratch import (
    scratch_folder,
    temporary_folder,
    write_and_read_back,
)

ENTRY, CLOSES = "_entry", "_closes"

# One NumPy step costs about as much as this many scalar steps, even with few active runs.
_VECTORIZE_RUNS_THRESHOLD = 16


def _identity(state: Any) -> Any:
    return state


@dataclass(frozen=True)
class StateMachine:
    """A fold definition: ``step(state, *inputs)`` returns the next state and an integer outcome.

    ``inputs`` names non-null columns. ``load`` and ``dump`` convert the state from and to its
    Spark value. If ``traced`` is set, every output row includes the state before its step.

    If the Spark value is a fixed-length array, ``step_all`` may provide a vectorized ``step``: it
    takes a matrix with one state per row and an array per input, and returns the next states and
    the outcomes.
    """

    step: Callable[..., tuple[Any, int]]
    inputs: Sequence[str]
    load: Callable[[Any], Any] = _identity
    dump: Callable[[Any], Any] = _identity
    traced: bool = False
    step_all: Callable[..., tuple[np.ndarray, np.ndarray]] | None = None


def fold(
    timeline: Timeline,
    machine: StateMachine,
    start: Column,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Fold each key's rows from the initial state ``start``, which must be constant per key.

    Returns the keys and ``keep_cols`` of each row with its ``outcome``, its ``state_before``
    if the machine is traced, and ``final_state``, which is null except on a key's last row.
    """
    keys = list(timeline.keys)
    order = list(timeline.order)

    def apply_fold(df: DataFrame) -> DataFrame:
        return _fold_runs(df, keys, order, machine, [*keys, *keep_cols])

    light = apply_fold(timeline.light.withColumn(ENTRY, start))
    if timeline.heavy is None:
        return light
    return light.unionByName(
        _fold_slices_sequentially(
            timeline.heavy.withColumn(ENTRY, start), keys, apply_fold
        )
    )


def sort_into_runs(
    df: DataFrame, run_keys: list[str], order: list[str], columns: list[str]
) -> DataFrame:
    """Sort rows into runs, selecting ``columns``, `ENTRY` and a `CLOSES` flag for each run's last row."""
    is_last = F.lead(F.lit(False), default=True).over(
        Window.partitionBy(*run_keys).orderBy(*order)
    )
    sorted_df = df.withColumn(CLOSES, is_last).sortWithinPartitions(*run_keys, *order)
    return sorted_df.select(*dict.fromkeys([*columns, ENTRY, CLOSES]))


def fold_runs_vectorized(
    machine: StateMachine,
    entry_states: np.ndarray,
    bounds: np.ndarray,
    inputs: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fold each run ``r`` (rows ``bounds[r]:bounds[r + 1]``) from ``entry_states[r]``.

    Steps are vectorized across runs until only the few longest remain, which finish in a scalar
    loop. Returns each row's outcome, the state before each row if the machine is traced, and
    each run's final state.
    """
    states = entry_states.copy()
    outcomes = np.empty(bounds[-1], np.int64)
    states_before = np.empty(
        (bounds[-1] if machine.traced else 0, states.shape[1]), states.dtype
    )
    active_runs, row_indices = np.arange(len(states)), bounds[:-1]
    while len(active_runs) > _VECTORIZE_RUNS_THRESHOLD:
        if machine.traced:
            states_before[row_indices] = states[active_runs]
        step_inputs = (column[row_indices] for column in inputs)
        states[active_runs], outcomes[row_indices] = machine.step_all(
            states[active_runs], *step_inputs
        )
        has_next = row_indices + 1 < bounds[active_runs + 1]
        active_runs, row_indices = active_runs[has_next], row_indices[has_next] + 1
    for run, start_index in zip(active_runs, row_indices):
        state = machine.load(states[run].tolist())
        remaining_rows = zip(
            *(column[start_index : bounds[run + 1]].tolist() for column in inputs)
        )
        for row_index, row in enumerate(remaining_rows, start_index):
            if machine.traced:
                states_before[row_index] = machine.dump(state)
            state, outcomes[row_index] = machine.step(state, *row)
        states[run] = machine.dump(state)
    return outcomes, states_before, states


def _to_list_array(
    states: np.ndarray, is_present: np.ndarray, list_type: pa.DataType
) -> pa.Array:
    """Build a list array with consecutive matrix rows where ``is_present``, and nulls elsewhere."""
    offsets = np.append(0, is_present.cumsum()) * states.shape[1]
    return pa.ListArray.from_arrays(
        offsets, states.ravel(), list_type, mask=pa.array(~is_present)
    )


def _fold_runs(
    df: DataFrame,
    run_keys: list[str],
    order: list[str],
    machine: StateMachine,
    keep_cols: list[str],
) -> DataFrame:
    """Fold each run from the entry state on its first row."""

    def fold_scalar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = machine.step
        dump = machine.dump
        state = None
        is_new_run = True
        for batch in batches:
            entry_states, outcomes, states_before, exit_states = (
                batch[ENTRY],
                [],
                [],
                [],
            )
            columns = (
                batch[name].to_numpy(False).tolist()
                for name in [CLOSES, *machine.inputs]
            )
            for is_last, *inputs in zip(*columns):
                if is_new_run:
                    state = machine.load(entry_states[len(outcomes)].as_py())
                states_before.append(dump(state) if machine.traced else None)
                state, outcome = step(state, *inputs)
                outcomes.append(outcome)
                exit_states.append(dump(state) if is_last else None)
                is_new_run = is_last
            states = (
                pa.array(values, entry_states.type)
                for values in (states_before, exit_states)
            )
            results = [
                *batch.select(keep_cols).columns,
                pa.array(outcomes, pa.int64()),
                *states,
            ]
            yield pa.record_batch(results, schema.names)

    def fold_vectorized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry_state = None
        for batch in filter(len, batches):
            is_last, *inputs = (
                batch[name].to_numpy(False) for name in [CLOSES, *machine.inputs]
            )
            bounds = np.flatnonzero(np.concatenate([[True], is_last[:-1], [True]]))
            entry_array = batch[ENTRY].take(bounds[:-1])
            entry_states = (
                entry_array.flatten()
                .to_numpy(False, writable=True)
                .reshape(len(entry_array), -1)
            )
            if carry_state is not None:
                entry_states[0] = carry_state
            outcomes, states_before, exit_states = fold_runs_vectorized(
                machine, entry_states, bounds, inputs
            )
            carry_state = None if is_last[-1] else exit_states[-1]
            before_array = _to_list_array(
                states_before, np.full(len(batch), machine.traced), entry_array.type
            )
            results = (
                pa.array(outcomes),
                before_array,
                _to_list_array(exit_states, is_last, entry_array.type),
            )
            yield pa.record_batch(
                [*batch.select(keep_cols).columns, *results], schema.names
            )

    schema = StructType([df.schema[name] for name in keep_cols]).add("outcome", "long")
    for name in ("state_before", "final_state"):
        schema.add(name, df.schema[ENTRY].dataType)
    runs = sort_into_runs(df, run_keys, order, [*keep_cols, *machine.inputs])
    return runs.mapInArrow(fold_vectorized if machine.step_all else fold_scalar, schema)


def _fold_slices_sequentially(
    heavy: DataFrame, keys: list[str], apply_fold: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Fold one slice of every heavy key per job, materializing the output so each is folded once.

    A key's steps still run sequentially, but no task reads more than one slice, and losing
    an executor only requires recomputing the slice in progress.
    """
    spark = heavy.sparkSession
    output_dir = scratch_folder(heavy.sparkSession, "relay")
    with temporary_folder(spark) as temp_dir:
        heavy.write.partitionBy(SLICE).parquet(filesystem.join(temp_dir, "rows"))
        staged_df = spark.read.schema(heavy.schema).parquet(
            filesystem.join(temp_dir, "rows")
        )
        states = staged_df.groupBy(*keys, ENTRY).agg(F.max(SLICE).alias("_last"))
        paths = []
        for (slice_id,) in sorted(staged_df.select(SLICE).distinct().collect()):
            states = write_and_read_back(
                states, filesystem.join(temp_dir, f"states-{slice_id}")
            )
            slice_df = staged_df.where(F.col(SLICE) == slice_id).drop(ENTRY)
            steps = apply_fold(broadcast_join_bounded(slice_df, states, keys, "left"))
            steps = broadcast_join_bounded(steps, states.drop(ENTRY), keys, "left")
            paths.append(filesystem.join(output_dir, str(slice_id)))
            steps = write_and_read_back(
                steps.withColumn("_last", F.col("_last") == slice_id), paths[-1]
            )
            exit_states = steps.select(*keys, "final_state").dropna(
                subset="final_state"
            )
            states = broadcast_join_bounded(states, exit_states, keys, "left").select(
                *keys, F.coalesce("final_state", ENTRY).alias(ENTRY), "_last"
            )
    if not paths:
        return apply_fold(heavy)
    final_state = F.when(F.col("_last"), F.col("final_state"))
    return (
        spark.read.parquet(*paths).withColumn("final_state", final_state).drop("_last")
    )
