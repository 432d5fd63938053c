"""Ordered per-key stream processing, backed by Spark's state store.

Rows reach a stateful function unsorted, so they are held in a reorder buffer until the watermark
passes them. An event-time timeout triggers processing for keys that receive no further rows. A task
holds a key's rows for one micro-batch plus the watermark delay, never its full history.

Each call to a stateful Python function costs milliseconds of Spark overhead. Keys are therefore
hashed into `settings.state_groups` groups, and one call processes all keys in a group.

Hot keys are sharded as described in `shards`, if the rule supports it.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playledger import settings
from playledger.functions.clock import column_to_micros
from playledger.streaming.arrivals import EventTime
from playledger.streaming.shards import (
    N_SHARDS,
    SHARD,
    shard_with_replication,
    shard_with_partial_sums,
)

Rows = dict[str, np.ndarray]
State = dict[str, Any]

TIME, ROW, OWNER = "time", "row", "owner"

_KEY = "_key"
_GROUP = "_group"
_CHANGES = "_changes"
_DUE = "_due"
_N_COPIES = "_n_copies"

_OUTPUT_BATCH_SIZE = 50_000

# Keys and rows are passed to Python as JSON, because pandas would coerce a bigint column with
# nulls to float and cannot represent the full timestamp range.
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxStringLen": str(2**31 - 1),
    "mode": "FAILFAST",
}


def _no_timeout(state: State) -> None:
    return None


@dataclass(frozen=True)
class StatefulRule:
    """A stateful computation over each key's ordered rows.

    ``advance(state, rows, watermark)`` receives the sorted rows up to the watermark, as one array
    each for `TIME`, `ROW` and the ``inputs``, which must be non-null bigints or strings. It updates
    ``state``, initialized from ``opening``, and returns an array for each of the bigint
    ``outputs``, plus `ROW` if there are payload columns. ``due(state)`` returns the time at which
    it must run even if no rows arrive.

    A rule supports sharding if it makes one of two guarantees: ``changes`` is true for every row
    that can modify the state, or consecutive rows produce the same state as a single row holding
    the totals of the inputs listed in ``sums``.

    A rule that emits one output per row and has no timeout can set ``together`` to be vectorized
    across keys. Each ``state`` field is then an array with one value per key, rows are grouped by
    key, and `OWNER` holds each row's index into those arrays.
    """

    inputs: Mapping[str, Column]
    opening: Mapping[str, int | bytes]
    outputs: Sequence[str]
    advance: Callable[[State, Rows, int], Rows]
    due: Callable[[State], int | None] = _no_timeout
    changes: Column | None = None
    sums: Sequence[str] = ()
    together: bool = False


def flag(condition: Column) -> Column:
    """Convert a condition to a rule input: 1 if true, 0 if false or null."""
    return condition.eqNullSafe(True).cast("long")


def _to_sort_key(stream: DataFrame, name: str) -> Column:
    """Convert a column to a non-null sort key that NumPy orders as Spark does, nulls first."""
    column = F.col(name)
    data_type = stream.schema[name].dataType
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return F.coalesce(column_to_micros(stream, name), F.lit(-(2**63)))
    if isinstance(data_type, IntegralType | BooleanType):
        return F.coalesce(column.cast("long"), F.lit(-(2**63)))
    if isinstance(data_type, NumericType):
        return F.coalesce(column.cast("double"), F.lit(-np.inf))
    return F.coalesce(
        F.concat(F.lit("."), F.make_valid_utf8(column.cast("string"))), F.lit("")
    )


def _sort_tiebreaker(stream: DataFrame, name: str) -> Column:
    """Return a tiebreaker for distinct values that `_to_sort_key` maps to the same sort key."""
    exact_types = IntegralType | BooleanType | TimestampType | TimestampNTZType
    return (
        F.isnull(name)
        if isinstance(stream.schema[name].dataType, exact_types)
        else F.col(name)
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _sort_by_key(
    rows: pa.Table, order: Sequence[str], distinct: bool
) -> tuple[Rows, pa.Array, np.ndarray]:
    """Return the rows sorted by key and ``order``, the unique keys, and each row's key index."""
    keys = pc.unique(rows[_KEY])
    key_indices = pc.index_in(rows[_KEY], keys).to_numpy()
    columns = {
        name: rows[name].to_numpy() for name in rows.column_names if name != _KEY
    }
    sort_keys = [key_indices, *(columns[name] for name in order)]
    indices = np.lexsort(sort_keys[::-1])
    if distinct and len(indices):
        is_duplicate = np.ones(len(indices) - 1, bool)
        for values in (column[indices] for column in sort_keys):
            is_nan = pd.isna(values)
            is_duplicate &= (values[1:] == values[:-1]) | (is_nan[1:] & is_nan[:-1])
        indices = indices[np.append(True, ~is_duplicate)]
    return (
        {name: column[indices] for name, column in columns.items()},
        keys,
        key_indices[indices],
    )


def _make_reorder_function(
    rule: StatefulRule, buffer_schema: StructType, order: Sequence[str], distinct: bool
) -> Callable:
    """Build the ``applyInPandasWithState`` function that buffers and sorts rows for the rule.

    Each group stores two tables: its pending rows, and the key states that differ from the initial
    state.
    """
    advance = rule.advance
    next_timeout = rule.due
    initial_state = dict(rule.opening)
    arrow_types = {LongType(): pa.int64(), DoubleType(): pa.float64()}
    row_schema = pa.schema(
        {f.name: arrow_types.get(f.dataType, pa.large_string()) for f in buffer_schema}
    )
    fields = {
        n: pa.binary() if isinstance(v, bytes) else pa.int64()
        for n, v in initial_state.items()
    }
    state_schema = pa.schema({_KEY: pa.large_string(), _DUE: pa.int64(), **fields})
    default_row = dict.fromkeys({ROW} & set(buffer_schema.names)) | dict.fromkeys(
        rule.outputs, 0
    )

    def advance_per_key(
        states: pa.Table,
        rows: Rows,
        keys: pa.Array,
        key_indices: np.ndarray,
        watermark: int,
    ) -> tuple[pa.Table, Rows]:
        """Advance each key that has rows or has timed out. Return all states and any results."""
        bounds = np.searchsorted(key_indices, np.arange(len(keys) + 1)).tolist()
        key_slices = dict(zip(keys.to_pylist(), map(slice, bounds, bounds[1:])))
        has_rows = pc.is_in(states[_KEY], keys)
        is_active = pc.or_(
            has_rows, pc.less_equal(states[_DUE], watermark).fill_null(False)
        )
        active_states = {
            entry[_KEY]: entry for entry in states.filter(is_active).to_pylist()
        }
        updated_states, results = [], {}
        for key, entry in (
            dict.fromkeys(key_slices, initial_state) | active_states
        ).items():
            state, key_slice = {
                name: entry[name] for name in initial_state
            }, key_slices.get(key, slice(0))
            output = advance(
                state,
                {name: column[key_slice] for name, column in rows.items()},
                watermark,
            )
            if any(map(len, output.values())):
                results[key] = output
            values = {
                name: type(default)(state[name])
                for name, default in initial_state.items()
            }
            if (timeout := next_timeout(values)) is not None or values != initial_state:
                updated_states.append({_KEY: key, _DUE: timeout, **values})
        idle_states = states.filter(pc.invert(is_active))
        return pa.concat_tables(
            [idle_states, pa.Table.from_pylist(updated_states, state_schema)]
        ), concat_results(results)

    def concat_results(results: Mapping[str, Rows]) -> Rows:
        if not results:
            return {}
        row_counts = [max(map(len, output.values())) for output in results.values()]
        columns = {
            name: np.concatenate([r[name] for r in results.values()])
            for name in default_row
        }
        return {**columns, _KEY: np.repeat(np.array(list(results), object), row_counts)}

    def advance_vectorized(
        states: pa.Table,
        rows: Rows,
        keys: pa.Array,
        key_indices: np.ndarray,
        watermark: int,
    ) -> tuple[pa.Table, Rows]:
        """Advance all keys that have rows in a single call. Return all states and any results."""
        if not len(keys):
            return states, {}
        has_rows = pc.is_in(states[_KEY], keys)
        active_states = states.filter(has_rows)
        idle_states = states.filter(pc.invert(has_rows))
        entries = active_states.take(
            pc.index_in(keys, active_states[_KEY].combine_chunks())
        )
        state = {
            name: np.array(entries[name].fill_null(default))
            for name, default in initial_state.items()
        }
        output = advance(state, {**rows, OWNER: key_indices}, watermark)
        new_states = pa.table(
            {_KEY: keys, _DUE: pa.nulls(len(keys)), **state}, schema=state_schema
        )
        updated_states = new_states.filter(
            np.any(
                [state[n] != default for n, default in initial_state.items()], axis=0
            )
        )
        results = {**output, _KEY: keys.to_numpy(zero_copy_only=False)[key_indices]}
        return pa.concat_tables([idle_states, updated_states]), results

    advance_keys = advance_vectorized if rule.together else advance_per_key

    def to_pandas_batches(results: Rows) -> Iterator[pd.DataFrame]:
        for offset in range(0, len(results[_KEY]), _OUTPUT_BATCH_SIZE):
            batch = {
                name: column[offset:][:_OUTPUT_BATCH_SIZE]
                for name, column in results.items()
            }
            yield pd.DataFrame({**batch, _N_COPIES: 0})

    def process_group(
        _: tuple, pdf_iter: Iterable[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # Release unused Arrow memory, or each worker retains the allocation of its largest group.
        pa.default_memory_pool().release_unused()
        input_tables = [
            pa.table(
                [pa.array(pdf[f.name].to_numpy(), f.type) for f in row_schema],
                schema=row_schema,
            )
            for pdf in filter(len, pdf_iter)
        ]
        if group_state.exists:
            states, pending = map(_deserialize_table, group_state.get)
        else:
            states = state_schema.empty_table()
            pending = row_schema.empty_table()
        buffer = pa.concat_tables([pending, *input_tables])
        watermark = group_state.getCurrentWatermarkMs() * 1000
        is_ready = pc.less_equal(buffer[TIME], watermark)
        ready = buffer.filter(is_ready)
        pending = buffer.filter(pc.invert(is_ready))

        rows, keys, key_indices = _sort_by_key(ready, order, distinct)
        states, results = advance_keys(states, rows, keys, key_indices, watermark)
        group_state.update((_serialize_table(states), _serialize_table(pending)))
        if deadlines := {
            pc.min(states[_DUE]).as_py(),
            pc.min(pending[TIME]).as_py(),
        } - {None}:
            # A timeout fires only once the watermark, in milliseconds, is strictly greater than it.
            group_state.setTimeoutTimestamp((min(deadlines) - 1) // 1000)
        if results:
            yield from to_pandas_batches(results)
        if n_duplicates := len(ready) - len(rows[TIME]):
            yield pd.DataFrame([{**default_row, _KEY: None, _N_COPIES: n_duplicates}])

    return process_group


def _assign_shards(
    df: DataFrame, rule: StatefulRule, order: Sequence[str], distinct: bool
) -> DataFrame:
    if not rule.sums:
        return shard_with_replication(df, F.xxhash64(*order), F.col(_CHANGES), ROW)
    unsharded_df = df.where(F.col(N_SHARDS) == 1)
    hot_df = df.where(F.col(N_SHARDS) > 1)
    if distinct:
        # Deduplicate first: duplicates cannot be detected once aggregated into a partial sum.
        hot_df = hot_df.dropDuplicatesWithinWatermark([_KEY, *order])
    sharded_df = shard_with_partial_sums(hot_df, _KEY, TIME, rule.sums, ROW)
    return unsharded_df.withColumn(SHARD, F.lit(0).cast("long")).unionByName(sharded_df)


def in_order(
    stream: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    rule: StatefulRule,
    keep: Sequence[str] = (),
    shards: Column | None = None,
    distinct: bool = False,
    few_keys: bool = False,
) -> DataFrame:
    """Apply a rule per key to a watermarked stream, ordered by event time and ``tiebreakers``.

    Returns a stream with the keys, the ``keep`` columns and the rule's outputs. Null is a valid
    key. ``shards`` gives each key's shard count, and requires a rule that supports sharding and
    produces row-level output. Like the keys and `settings.state_groups`, it must not change for
    a given checkpoint.

    With ``distinct``, rows are deduplicated on key, time and ``tiebreakers``. This happens in the
    reorder buffer and needs no extra state. The observed metrics ``copies`` count the duplicates.
    With ``few_keys``, each key gets its own group, which distributes keys more evenly over tasks.
    """
    event_time = EventTime.of(stream)
    group_cols = [_GROUP]
    sort_keys = {
        f"tie_{i}": _to_sort_key(stream, name) for i, name in enumerate(tiebreakers)
    }
    if distinct and tiebreakers:
        sort_keys["tie_last"] = F.xxhash64(
            *(_sort_tiebreaker(stream, name) for name in tiebreakers)
        )
    payload = {ROW: F.to_json(F.struct(*keep), _JSON_OPTIONS)} if keep else {}
    columns = [
        F.to_json(F.struct(*keys), _JSON_OPTIONS).alias(_KEY),
        event_time.derived(event_time.micros, TIME),
        *(
            column.alias(name)
            for name, column in {**sort_keys, **rule.inputs, **payload}.items()
        ),
    ]
    input_df = stream.select(*columns)
    order = [TIME, *sort_keys]
    buffer_schema = input_df.schema
    if shards is not None:
        if not keep or (rule.changes is None and not rule.sums):
            raise ValueError("this rule cannot be split into shards")
        flags = [] if rule.sums else [rule.changes.alias(_CHANGES)]
        annotated_df = stream.select(*columns, shards.alias(N_SHARDS), *flags)
        group_cols = [_GROUP, SHARD]
        input_df = _assign_shards(annotated_df, rule, order, distinct).select(
            *input_df.columns, SHARD
        )

    n_groups = settings.state_groups(stream.sparkSession)
    group_key = F.col(_KEY) if few_keys else F.pmod(F.xxhash64(_KEY), n_groups)
    grouped = input_df.withColumn(_GROUP, group_key).groupBy(*group_cols)
    string_cols = [_KEY, *payload]
    long_cols = [*rule.outputs, _N_COPIES]
    result_df = grouped.applyInPandasWithState(
        _make_reorder_function(rule, buffer_schema, order, distinct),
        ", ".join(
            [
                *(f"{name} string" for name in string_cols),
                *(f"{name} long" for name in long_cols),
            ]
        ),
        "known binary, waiting binary",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    if distinct:
        n_duplicates = F.coalesce(F.sum(_N_COPIES), F.lit(0))
        result_df = result_df.observe("copies", n_duplicates.alias("n_copies"))

    json_fields = {_KEY: keys, **dict.fromkeys(payload, keep)}
    parsed_cols = {
        c: F.from_json(c, stream.select(*names).schema, _JSON_OPTIONS)
        for c, names in json_fields.items()
    }
    parsed_df = result_df.dropna(subset=list(json_fields)).withColumns(parsed_cols)
    return parsed_df.select(*(f"{column}.*" for column in json_fields), *rule.outputs)
