"""Parallel folds over the slices of a heavy key, for integer states with any range.

All states in an interval follow the same transitions through a slice, so a slice is summarised by
a map with one *piece* per interval. The map's size depends on the rows, never on the state range.
Slices are summarised in parallel, and a key's maps are then chained with one binary search each.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.plans.fold import ENTRY, StateMachine, fold, sort_into_runs
from playledger.plans.tabulated import iter_run_blocks
from playledger.plans.timeline import SLICE, Timeline

# Sentinel period for a piece that shifts all its states by the same amount.
UNBOUNDED = 2**63 - 1

_PART = "_part"


class IntervalMap(NamedTuple):
    """A piecewise map from entry state to exit state and total, split at the ascending ``starts``.

    ``exits`` and ``totals`` hold the result for each piece's first state. Within a piece, the exit
    state increases with the entry state and wraps around after every period (``periods``), at
    which point the total changes by the piece's gain (``gains``).
    """

    starts: np.ndarray
    exits: np.ndarray
    totals: np.ndarray
    periods: np.ndarray | int = UNBOUNDED
    gains: np.ndarray | int = 0

    def at(self, state: int) -> tuple[int, int]:
        """Return the exit state and total for the given entry state."""
        piece_index = np.searchsorted(self.starts, state, "right") - 1
        start, exit_state, total, period, gain = (
            int(f[piece_index]) for f in np.broadcast_arrays(*self)
        )
        n_periods, remainder = divmod(state - start, period)
        return exit_state + remainder, total + gain * n_periods


def chain_interval_maps(
    timeline: Timeline,
    input_cols: Sequence[str],
    build_maps: Callable[..., Iterable[IntervalMap]],
    start: Column,
) -> DataFrame:
    """Return each heavy slice's `ENTRY` and ``total``, with ``final_state`` on a key's last slice.

    ``build_maps`` takes one array per input column for a range of consecutive rows, and returns
    one or more maps that, applied in order, are equivalent to folding those rows.
    """
    keys = timeline.keys
    run_keys = [*timeline.keys, SLICE]
    fields = IntervalMap._fields

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        part_ids = count()
        for runs in iter_run_blocks(batches):
            columns = [runs.column(name) for name in input_cols]
            for run_start, run_end in pairwise(runs.bounds):
                run_inputs = (column[run_start:run_end] for column in columns)
                maps = [
                    np.broadcast_arrays(*interval_map)
                    for interval_map in build_maps(*run_inputs)
                ]
                table = runs.rows.select([*run_keys, ENTRY]).take(
                    [run_start] * len(maps)
                )
                table = table.append_column(
                    _PART, pa.array([next(part_ids) for _ in maps])
                )
                for name, values in zip(fields, zip(*maps)):
                    table = table.append_column(
                        name, pa.array(values, pa.list_(pa.int64()))
                    )
                yield from table.to_batches()

    heavy_df = timeline.heavy.withColumn(ENTRY, start.cast("long"))
    array_cols = (F.lit(None).cast("array<long>").alias(name) for name in fields)
    schema = heavy_df.select(
        *run_keys, ENTRY, F.lit(None).cast("long").alias(_PART), *array_cols
    ).schema
    maps_df = sort_into_runs(
        heavy_df, run_keys, list(timeline.order), [*run_keys, *input_cols]
    ).mapInArrow(summarise_batches, schema)
    machine = StateMachine(
        lambda state, *arrays: IntervalMap(*arrays).at(state), fields, traced=True
    )
    steps = fold(
        Timeline(keys, (SLICE, _PART), maps_df), machine, F.col(ENTRY), [SLICE, _PART]
    )
    return steps.groupBy(*run_keys).agg(
        F.min_by("state_before", _PART).alias(ENTRY),
        F.sum("outcome").alias("total"),
        F.max("final_state").alias("final_state"),
    )
