"""Hot-key sharding to mitigate data skew in stateful operators.

A key is split into *shards*, each with its own copy of the state and a subset of the rows. The
copies are kept consistent in one of two ways:

- Replication: if most rows only read the state, the few that modify it are sent to every shard.
- Partial sums: if state updates are additive, time slices are assigned to shards round-robin, and
  each shard receives a *partial-sum row* for every slice assigned to another shard.

A key cannot be sharded if every row depends on the previous one. In that case, `max_batch_bytes`
limits how much of a backlog one micro-batch may read.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from itertools import chain
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger import settings
from playledger.functions.clock import MICROSECOND

SHARD, N_SHARDS = "_shard", "_n_shards"
PARTIAL_SUM_INTERVAL = timedelta(seconds=10)

_SLICE = "_slice"
_PARTIAL_SUM_BATCH_SIZE = 2**18

HotKeys = Sequence[Sequence[Any]]


def time_slice(micros: Column) -> Column:
    """Return the index of the `PARTIAL_SUM_INTERVAL` time slice that contains a timestamp."""
    return F.call_function("div", micros, F.lit(PARTIAL_SUM_INTERVAL // MICROSECOND))


def _all_shard_ids() -> Column:
    return F.sequence(F.lit(0), F.col(N_SHARDS) - 1)


def shard_with_replication(
    df: DataFrame, salt: Column, is_replicated: Column, payload_col: str
) -> DataFrame:
    """Assign each row a `SHARD`, computed as ``salt`` modulo `N_SHARDS`.

    Rows matching ``is_replicated`` are also sent to all other shards, with a null ``payload_col``.
    """
    primary_shard = F.pmod(salt, N_SHARDS)
    target_shards = F.when(is_replicated, _all_shard_ids()).otherwise(
        F.array(primary_shard)
    )
    sharded_df = df.withColumn(SHARD, F.explode(target_shards))
    return sharded_df.withColumn(
        payload_col, F.when(F.col(SHARD) == primary_shard, F.col(payload_col))
    )


def shard_with_partial_sums(
    df: DataFrame, key: str, micros_col: str, sum_cols: Sequence[str], payload_col: str
) -> DataFrame:
    """Assign each row a `SHARD` by time slice, and add partial sums for the key's other shards.

    A partial-sum row aggregates rows from one slice and micro-batch. It has the sums of
    ``sum_cols``, a null ``payload_col`` and the minimum of every other column, so it sorts within
    its slice and is not late unless one of its source rows is.
    """
    group_cols = [key, _SLICE]
    value_cols = df.drop(key, payload_col).columns
    aggregates = [(name, "sum" if name in sum_cols else "min") for name in value_cols]

    def compute_partial_sums(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        aggregated = table.group_by(group_cols, use_threads=False).aggregate(aggregates)
        columns = {
            name: aggregated[f"{name}_{agg_func}"] for name, agg_func in aggregates
        }
        columns |= {name: aggregated[name] for name in group_cols}
        columns[payload_col] = pa.nulls(len(aggregated), table[payload_col].type)
        return pa.table(columns, schema=table.schema).to_batches()

    def append_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            yield batch
            if len(hot_rows := batch.filter(pc.greater(batch[N_SHARDS], 1))):
                buffer.append(hot_rows)
                n_buffered += len(hot_rows)
            if n_buffered >= _PARTIAL_SUM_BATCH_SIZE:
                yield from compute_partial_sums(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield from compute_partial_sums(buffer)

    sliced_df = df.withColumn(_SLICE, time_slice(F.col(micros_col)))
    combined_df = sliced_df.repartition(*group_cols).mapInArrow(
        append_partial_sums, sliced_df.schema.toNullable()
    )
    primary_shard = F.array(F.pmod(_SLICE, N_SHARDS))
    target_shards = F.when(
        F.isnull(payload_col), F.array_except(_all_shard_ids(), primary_shard)
    ).otherwise(primary_shard)
    return combined_df.withColumn(SHARD, F.explode(target_shards)).drop(_SLICE)


def find_hot_keys(
    log_df: DataFrame, key: str, n_replicated: Column
) -> list[tuple[Any, int]]:
    """Return ``(key, shard count)`` for each key in a stored log that is worth sharding.

    A hot key exceeds the target row count of a shuffle partition, so there are fewer hot keys than
    partitions. ``n_replicated`` is an aggregate expression counting the replicated or partial-sum
    rows each shard receives. The shard count is capped so that these at most double the key's rows.
    """
    spark = log_df.sparkSession
    n_rows = log_df.count()
    target_rows = max(
        settings.slice_rows(spark), n_rows // settings.shuffle_partitions(spark)
    )
    if n_rows <= target_rows:
        return []
    key_rows = F.count("*")
    n_shards = F.ceil(
        F.least(4 * key_rows / target_rows, key_rows / (n_replicated + 1))
    )
    counts_df = log_df.groupBy(key).agg(
        F.when(key_rows > target_rows, n_shards).alias("n_shards")
    )
    return [
        tuple(row) for row in counts_df.dropna().where(F.col("n_shards") > 1).collect()
    ]


def shard_count_column(key: str, hot_keys: HotKeys) -> Column | None:
    """Build the streaming operators' ``shards`` argument from the result of `find_hot_keys`."""
    if not hot_keys:
        return None
    shard_counts = F.create_map(*map(F.lit, chain.from_iterable(hot_keys)))
    return F.coalesce(F.try_element_at(shard_counts, key), F.lit(1))


def max_batch_bytes(
    log_df: DataFrame, n_bytes: int, key: str, hot_keys: HotKeys = ()
) -> int:
    """Estimate the largest micro-batch size at which every key or shard of a log fits in a task.

    The result is capped at `settings.trigger_bytes` and at roughly `settings.task_rows` rows per
    concurrent task. Skew is estimated from a sample of about that size out of the log's
    ``n_bytes``. Whole files are sampled, so a key that is hot in only a few can exceed the estimate.
    """
    spark = log_df.sparkSession
    n_rows = log_df.count()
    max_bytes = settings.trigger_bytes(spark)
    task_bytes = settings.task_bytes(spark)
    if n_rows:
        row_limit_bytes = max(n_bytes * settings.task_rows(spark) // n_rows, 1)
        n_tasks = min(
            settings.shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        max_bytes = min(max_bytes, row_limit_bytes * n_tasks)
        task_bytes = min(task_bytes, row_limit_bytes)
    if min(max_bytes, n_bytes) <= task_bytes:
        return max_bytes
    sample_df = log_df.where(
        F.pmod(F.xxhash64("_metadata.file_name"), max(n_bytes // max_bytes, 1)) == 0
    )
    shard_rows = F.col("count") / (shard_count_column(key, hot_keys) if hot_keys else 1)
    counts_df = sample_df.groupBy(key).count()
    max_fraction = counts_df.agg(
        F.max(F.when(F.isnotnull(key), shard_rows)) / F.sum("count")
    ).first()[0]
    return min(max_bytes, int(task_bytes / max_fraction)) if max_fraction else max_bytes
