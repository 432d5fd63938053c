"""Ordered folds over a small integer state, vectorized with NumPy.

A light key is folded from its initial state. Every slice of a heavy key is folded from all
possible states at once, producing a transition table of exit states and totals. Chaining those
tables gives the key's result, so slices run in parallel and each is read only once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.plans.fold import CLOSES, ENTRY, StateMachine, fold, sort_into_runs
from playledger.plans.timeline import SLICE, Timeline

_BLOCK_ROWS = 2**17
_CHUNK_ROWS = 128


class Runs(NamedTuple):
    """A block of sorted rows in which run ``r`` spans ``bounds[r]:bounds[r + 1]``."""

    rows: pa.Table
    bounds: np.ndarray

    def column(self, name: str) -> np.ndarray:
        """Return the named column as a NumPy array."""
        return self.rows[name].to_numpy()

    @property
    def goes_on(self) -> bool:
        """Whether the last run continues in the next block."""
        return not self.rows[CLOSES][-1].as_py()


@dataclass(frozen=True)
class FoldRule:
    """A fold definition: ``run(runs, entries)`` folds each run from every state in its ``entries`` row.

    ``run`` returns the exit states, followed by one array of the same shape for each of ``totals``.
    """

    run: Callable[[Runs, np.ndarray], Sequence[np.ndarray]]
    inputs: Sequence[str]
    totals: Sequence[str]
    states: range


def iter_run_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Runs]:
    """Yield `sort_into_runs` output in bounded blocks large enough to amortize NumPy call overhead."""

    def build_block(block_batches: list[pa.RecordBatch]) -> Runs:
        rows = pa.Table.from_batches(block_batches).combine_chunks()
        return Runs(rows, np.union1d([0, len(rows)], np.flatnonzero(rows[CLOSES]) + 1))

    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= _BLOCK_ROWS:
            yield build_block(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield build_block(buffer)


def _tables(
    rows: DataFrame,
    run: list[str],
    order: list[str],
    rule: FoldRule,
    states: range | None,
) -> DataFrame:
    """Build each run's ``_exits`` and totals arrays for all ``states``, or its entry state if None."""
    output_names = ["_exits", *rule.totals]

    def tabulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = None
        for runs in iter_run_blocks(batches):
            run_table = runs.rows.select([*run, ENTRY]).take(runs.bounds[:-1])
            initial_states = run_table[ENTRY].to_numpy()[:, None]
            entries = (
                initial_states.copy()
                if states is None
                else np.tile(states, initial_states.shape)
            )
            if carry is not None:
                entries[0] = carry[0]
            results = np.array(rule.run(runs, entries))
            if carry is not None:
                results[1:, 0] += carry[1:]
            carry = results[:, -1] if runs.goes_on else None
            offsets = np.arange(len(run_table) + 1) * entries.shape[1]
            for name, values in zip(output_names, results):
                run_table = run_table.append_column(
                    name, pa.ListArray.from_arrays(offsets, values.ravel())
                )
            yield from run_table[: len(run_table) - runs.goes_on].to_batches()

    array_cols = (F.lit(None).cast("array<long>").alias(name) for name in output_names)
    schema = rows.select(*run, ENTRY, *array_cols).schema
    return sort_into_runs(rows, run, order, [*run, *rule.inputs]).mapInArrow(
        tabulate, schema
    )


def _chain_slices(timeline: Timeline, rule: FoldRule, start: Column) -> DataFrame:
    """Return each heavy slice's `ENTRY` and totals, with ``final_state`` on a key's last slice."""
    keys, min_state = timeline.keys, rule.states.start
    heavy_df = timeline.heavy.withColumn(ENTRY, start)
    tables = _tables(heavy_df, [*keys, SLICE], list(timeline.order), rule, rule.states)
    machine = StateMachine(
        lambda state, exit_states: (int(exit_states[state - min_state]), state),
        ["_exits"],
    )
    slices = fold(
        Timeline(keys, (SLICE,), tables), machine, F.col(ENTRY), [SLICE, *rule.totals]
    )
    state_index = (F.col("outcome") - min_state).cast("int")
    totals = (F.get(name, state_index).alias(name) for name in rule.totals)
    return slices.select(
        *keys, SLICE, F.col("outcome").alias(ENTRY), "final_state", *totals
    )


def fold_totals(timeline: Timeline, rule: FoldRule, start: Column) -> DataFrame:
    """Fold from ``start`` and return one row per key with ``final_state`` and the rule's totals."""
    keys = list(timeline.keys)
    start = start.cast("long")
    light = _tables(
        timeline.light.withColumn(ENTRY, start), keys, list(timeline.order), rule, None
    )
    totals = (F.col(name)[0].alias(name) for name in rule.totals)
    light = light.select(*keys, F.col("_exits")[0].alias("final_state"), *totals)
    if timeline.heavy is None:
        return light
    slices = _chain_slices(timeline, rule, start)
    return light.union(
        slices.groupBy(*keys).agg(F.max("final_state"), *map(F.sum, rule.totals))
    )


Step = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _fold_in_lockstep(
    step: Step, starts: np.ndarray, lengths: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fold the ranges given by ``starts`` and ``lengths``, vectorizing each step across them."""
    sort_order = np.argsort(-lengths)
    starts = starts[sort_order, None]
    states = entries[sort_order]
    totals = np.zeros_like(entries)
    for offset, n_active in enumerate(
        len(lengths) - np.bincount(lengths).cumsum()[:-1]
    ):
        states[:n_active], outcomes = step(
            states[:n_active], starts[:n_active] + offset
        )
        totals[:n_active] += outcomes
    inverse_order = np.argsort(sort_order)
    return states[inverse_order], totals[inverse_order]


def fold_stepwise(
    step: Step, states: range, runs: Runs, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return exit states and summed outcomes for a rule defined only by ``step(states, row_indices)``.

    A long run would require many small NumPy calls. To avoid this, transition tables for all
    chunks after the first are computed together and then applied sequentially.
    """
    lengths = np.diff(runs.bounds)
    entries, totals = _fold_in_lockstep(
        step, runs.bounds[:-1], lengths.clip(max=_CHUNK_ROWS), entries
    )

    n_chunks = (lengths - 1) // _CHUNK_ROWS
    run_ids = np.repeat(np.arange(len(lengths)), n_chunks)
    first_chunks = n_chunks.cumsum() - n_chunks
    offsets = (np.arange(len(run_ids)) - first_chunks[run_ids] + 1) * _CHUNK_ROWS
    starts = runs.bounds[run_ids] + offsets
    sizes = (lengths[run_ids] - offsets).clip(max=_CHUNK_ROWS)
    chunk_exits, chunk_totals = _fold_in_lockstep(
        step, starts, sizes, np.tile(states, (len(run_ids), 1))
    )

    def apply_chunks(
        current_states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            chunk_exits[chunks, current_states - states.start],
            chunk_totals[chunks, current_states - states.start],
        )

    entries, remaining_totals = _fold_in_lockstep(
        apply_chunks, first_chunks, n_chunks, entries
    )
    return entries, totals + remaining_totals
