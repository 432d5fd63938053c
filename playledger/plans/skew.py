"""Skew detection and skew-aware joins for keys that are too large for one task.

A key is *heavy* when it has more rows than a slice. The slice size is the larger of
``spark.playledger.sliceRows`` and the input row count divided by `MAX_SLICES`. There are
therefore at most `MAX_SLICES` heavy keys or slice boundaries regardless of input size,
which bounds the size of the broadcasts built from them.

Sizes are estimated from a sample. Sampling affects only the partitioning, never the result.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger import settings

MAX_SLICES = 32_768
MAX_BROADCAST_IDS = 2_000_000

_SAMPLES_PER_SLICE = 64
_SAMPLE_SEED = 7
_MAX_TASK_SIZE_FACTOR = 8


def _sample(
    rows: DataFrame, slice_rows: int | None, n_rows: int | None = None
) -> tuple[DataFrame, int] | None:
    """Return a bounded sample and its row count per slice, or None if the input fits in one slice."""
    slice_rows = slice_rows or settings.slice_rows(rows.sparkSession)
    n_rows = rows.count() if n_rows is None else n_rows
    if n_rows <= slice_rows:
        return None
    slice_rows = max(slice_rows, -(-n_rows // MAX_SLICES))
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    return rows.sample(samples_per_slice / slice_rows, _SAMPLE_SEED), samples_per_slice


def _materialize_layout(rows: DataFrame) -> DataFrame | None:
    """Materialize a sampled layout on the driver so it stays the same across uses and retries."""
    layout = rows.limit(MAX_SLICES).toArrow()
    return (
        rows.sparkSession.createDataFrame(layout, rows.schema) if len(layout) else None
    )


def heavy_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the heavy values of ``keys``, or None if there are none."""
    sampled = _sample(rows.select(*keys), None)
    if sampled is None:
        return None
    sample, samples_per_slice = sampled
    return _materialize_layout(
        sample.groupBy(*keys)
        .count()
        .where(F.col("count") > samples_per_slice)
        .select(*keys)
    )


def find_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_rows: int | None = None,
    n_rows: int | None = None,
) -> DataFrame | None:
    """Return the ``order`` values where heavy keys start a new slice, or None if there are none."""
    sampled = _sample(rows.select(*keys, *order), slice_rows, n_rows)
    if sampled is None:
        return None
    sample, samples_per_slice = sampled
    row_index = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    is_boundary = (F.col("_place") > 0) & (F.col("_place") % samples_per_slice == 0)
    return _materialize_layout(
        sample.withColumn("_place", row_index).where(is_boundary).drop("_place")
    )


def broadcast_join_bounded(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe broadcast join with a DataFrame of a few rows per heavy key or slice."""
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    broadcast_df = F.broadcast(small_df.withColumnsRenamed(aliases))
    return rows.join(broadcast_df, join_condition, how).drop(*aliases.values())


def skew_join_with_heavy_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    heavy: DataFrame | None,
) -> DataFrame:
    """Perform a `skew_join` using the precomputed heavy keys of ``facts``."""
    keys = list(keys)
    if heavy is None:
        return facts.join(lookup, keys, how)
    heavy_lookup = F.broadcast(broadcast_join_bounded(lookup, heavy, keys, "left_semi"))
    light_joined = broadcast_join_bounded(facts, heavy, keys, "left_anti").join(
        lookup, keys, how
    )
    heavy_joined = broadcast_join_bounded(facts, heavy, keys, "left_semi").join(
        heavy_lookup, keys, how
    )
    return light_joined.unionByName(heavy_joined)


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` of any size that has at most one row per key.

    Lookup rows for heavy keys are broadcast to avoid shuffling the matching facts.
    All other facts use a regular join.
    """
    return skew_join_with_heavy_keys(facts, lookup, keys, how, heavy_keys(facts, keys))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level ``aggregates`` to each row, keeping the groups that satisfy ``having``.

    Acts as a window over ``keys`` without moving a whole group to one partition. Groups are
    aggregated before the shuffle. Rows are salted by ``salt_by``, and a group's aggregates are
    replicated only to the salts it uses. ``rows`` is read twice, and null keys are dropped.
    """
    n_salts = settings.shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(n_salts)))
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    groups = salted.groupBy(*keys).agg(
        *agg_exprs, F.collect_set("_salt").alias("_salt")
    )
    if having is not None:
        groups = groups.where(having)
    salted_groups = groups.withColumn("_salt", F.explode("_salt"))
    return salted.join(salted_groups, [*keys, "_salt"]).drop("_salt")


def broadcast_if_small(ids: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to ``ids`` if it has at most `MAX_BROADCAST_IDS` rows.

    Assumes a few fixed-width columns. Pass an upper bound as ``n_rows`` to skip the count.
    """
    n_rows = ids.count() if n_rows is None else n_rows
    return F.broadcast(ids) if n_rows <= MAX_BROADCAST_IDS else ids


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys``, targeting `settings.task_rows` per partition.

    The partition count is set explicitly. Spark does not split a window's shuffle partitions if
    the session has few, and coalesces them by compressed size if it has many. Either way, task
    memory would grow with the input.

    Above `settings.max_bypass_merge_partitions`, a scan task must buffer its whole input split to
    sort it, and a highly compressed split can hold dozens of tasks' worth of rows. Partitions may
    therefore grow up to eight times the target size to stay within that threshold.
    """
    spark = rows.sparkSession
    n_partitions = min(-(-n_rows // settings.task_rows(spark)), MAX_SLICES)
    if n_partitions <= 1:
        return rows.repartition(*keys)
    bypass_threshold = settings.max_bypass_merge_partitions(spark)
    if n_partitions <= _MAX_TASK_SIZE_FACTOR * bypass_threshold:
        n_partitions = min(n_partitions, bypass_threshold)
    parallelism = min(
        settings.shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return rows.repartition(max(n_partitions, parallelism), *keys)


def repartition_for_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition small, compute-intensive rows that Spark would coalesce into a few tasks."""
    return rows.repartition(settings.shuffle_partitions(rows.sparkSession), key)
