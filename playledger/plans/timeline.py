"""Skew-tolerant window functions for data where one key may be far too large for a task.

Non-skewed (light) keys use a plain Spark window. Skewed (heavy) keys are split into consecutive
slices that are sorted in parallel; each slice is then adjusted using one broadcast row that
aggregates the preceding (or following) slices. Slice boundaries use the full sort key, so they
work even if all of a key's rows share one timestamp.
"""

import operator
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playledger.plans.skew import (
    find_slice_boundaries,
    repartition_by_row_count,
    broadcast_join_bounded,
)
from playledger.sources.scratch import cached

SLICE = "_slice"
COPIES = "copies"

DuplicatePolicy = Literal["drop", "count", "absent"]


@dataclass(frozen=True)
class Cumulative:
    """An associative ``aggregate`` of ``value`` up to and including each row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        """Return the running aggregate within one window partition."""
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate of one slice."""
        return self.aggregate(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Combine the partial aggregates of all preceding slices."""
        return self.aggregate(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def merge(self, local: Column, carry: Column) -> Column:
        """Combine the slice-local value with the carry-over from preceding slices."""
        return F.coalesce(self.combine(local, carry), local)


@dataclass(frozen=True)
class Nearest:
    """The nearest non-null ``value`` on an earlier row, or on a later one if ``forward``."""

    value: Column
    forward: bool

    def over(self, window: WindowSpec) -> Column:
        """Return the nearest non-null value within one window partition."""
        return self.carry(self.value, window)

    def summary(self, sort_key: Column) -> Column:
        """Return a slice's last non-null value, or its first if ``forward``."""
        agg_func = F.min_by if self.forward else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), sort_key))

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return the nearest non-null summary from the preceding (or following) slices."""
        offset = F.lit(1)
        default = F.lit(None)
        ignore_nulls = F.lit(True)
        func_name = "lead" if self.forward else "lag"
        return F.call_function(func_name, summary, offset, default, ignore_nulls).over(
            slice_window
        )

    def merge(self, local: Column, carry: Column) -> Column:
        """Return the slice-local value, falling back to the carry-over if it is null."""
        return F.coalesce(local, carry)


RunningAggregate = Cumulative | Nearest


def total(value: Column) -> RunningAggregate:
    """Build a running sum of a number, or running count of a condition, for `Timeline.scan`."""
    return Cumulative(F.coalesce(value.cast("long"), F.lit(0)), F.sum, operator.add)


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum for `Timeline.scan`."""
    return Cumulative(value, F.min, F.least)


def previous_non_null(value: Column) -> RunningAggregate:
    """Build a lookup of the last non-null value before each row, for `Timeline.scan`."""
    return Nearest(value, forward=False)


def next_non_null(value: Column) -> RunningAggregate:
    """Build a lookup of the first non-null value after each row, for `Timeline.scan`."""
    return Nearest(value, forward=True)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, shuffled once and reused for any number of scans.

    ``light`` holds the rows of non-skewed keys. ``heavy`` holds the rows of skewed keys with a
    slice ID, and ``heavy_keys`` lists those keys; both are None if no key is skewed.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    light: DataFrame
    heavy: DataFrame | None = None
    heavy_keys: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        repeats: DuplicatePolicy = "drop",
        sized_like: DataFrame | None = None,
        slice_rows: int | None = None,
    ) -> Self:
        """Partition ``rows``. Rows with equal ``keys`` and ``order`` must be exact duplicates.

        ``repeats`` sets whether duplicates are dropped, counted in a ``copies`` column, or
        assumed absent. The partitioning is chosen from a sample of ``rows``; if they are
        expensive to compute, pass a cheaper DataFrame with similar keys as ``sized_like``.
        """
        keys, order = tuple(keys), tuple(order)
        sizing_df = rows if sized_like is None else sized_like
        n_rows = sizing_df.count()
        boundaries = find_slice_boundaries(sizing_df, keys, order, slice_rows, n_rows)
        if boundaries is None:
            return cls(
                keys, order, _partition_by_key(rows, keys, order, repeats, n_rows)
            )

        sorted_bounds = F.sort_array(F.collect_list(F.struct(*order)))
        bounds_by_key = (
            boundaries.coalesce(1).groupBy(*keys).agg(sorted_bounds.alias("_cuts"))
        )
        max_boundaries, has_duplicate_boundaries = bounds_by_key.agg(
            F.max(F.size("_cuts")),
            F.bool_or(F.size(F.array_distinct("_cuts")) < F.size("_cuts")),
        ).first()
        light_rows = broadcast_join_bounded(rows, boundaries, keys, "left_anti")
        light = _partition_by_key(light_rows, keys, order, repeats, n_rows)
        heavy = _assign_slice_ids(
            broadcast_join_bounded(rows, bounds_by_key, keys, "inner"),
            order,
            max_boundaries,
        )
        if has_duplicate_boundaries:
            # Duplicates of one row fill a whole slice and cannot be split, so deduplicate first.
            heavy = repartition_by_row_count(
                _apply_duplicate_policy(heavy, repeats), [*keys, SLICE], n_rows
            )
        else:
            heavy = _partition_by_key(heavy, [*keys, SLICE], order, repeats, n_rows)
        return cls(keys, order, light, heavy, bounds_by_key.select(*keys))

    @property
    def rows(self) -> DataFrame:
        """All rows as a plain DataFrame."""
        if self.heavy is None:
            return self.light
        return self.light.unionByName(self.heavy.drop(SLICE))

    @property
    def place(self) -> Column:
        """The sort key: a row's order columns as one comparable struct."""
        return F.struct(*self.order)

    def cached(self) -> AbstractContextManager:
        """Cache the partitioned rows for the duration of a ``with`` block that reuses them."""
        return cached(*(rows for rows in (self.light, self.heavy) if rows is not None))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a row-wise transformation, which must preserve the key and order columns."""
        heavy = None if self.heavy is None else func(self.heavy)
        return replace(self, light=func(self.light), heavy=heavy)

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``."""
        return self.transform(lambda rows: rows.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace columns."""
        return self.transform(lambda rows: rows.withColumns(columns))

    def drop(self, *columns: str) -> Self:
        """Drop columns."""
        return self.transform(lambda rows: rows.drop(*columns))

    def attach(self, lookup_df: DataFrame, how: str = "left") -> Self:
        """Join a DataFrame with at most one row per key, without reshuffling the timeline."""
        keys = list(self.keys)
        light = self.light.join(lookup_df, keys, how)
        if self.heavy is None:
            return replace(self, light=light)
        heavy_lookup_df = broadcast_join_bounded(
            lookup_df, self.heavy_keys, keys, "left_semi"
        )
        heavy = self.heavy.join(F.broadcast(heavy_lookup_df), keys, how)
        return replace(self, light=light, heavy=heavy)

    def scan(self, *, within: str | None = None, **aggs: RunningAggregate) -> Self:
        """Add running aggregates (e.g. `total`, `previous_non_null`, `next_non_null`) as columns.

        If ``within`` is set, they reset whenever that column changes. It must be
        non-decreasing in each key's sort order, like a session number.
        """
        group_cols = [*self.keys, within] if within else [*self.keys]

        def apply_window(rows: DataFrame, partition_cols: list[str]) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            return rows.withColumns(
                {name: agg.over(window) for name, agg in aggs.items()}
            )

        light = apply_window(self.light, group_cols)
        if self.heavy is None:
            return replace(self, light=light)

        carries = self._carries(group_cols, within, aggs)
        heavy = broadcast_join_bounded(
            apply_window(self.heavy, [*group_cols, SLICE]),
            carries,
            [*group_cols, SLICE],
            "left",
        )
        merged = {n: agg.merge(F.col(n), F.col("_carry")[n]) for n, agg in aggs.items()}
        return replace(
            self, light=light, heavy=heavy.withColumns(merged).drop("_carry")
        )

    def per_slice(self, by: Sequence[str], *aggregates: Column) -> DataFrame:
        """Aggregate by key, ``slice_no`` and ``by`` without a shuffle. No group exceeds a slice."""
        light = self.light.groupBy(*self.keys, *by).agg(
            *aggregates, F.lit(0).alias("slice_no")
        )
        if self.heavy is None:
            return light
        heavy = self.heavy.groupBy(*self.keys, SLICE, *by).agg(*aggregates)
        return light.unionByName(heavy.withColumnRenamed(SLICE, "slice_no"))

    def _carries(
        self,
        group_cols: list[str],
        within: str | None,
        aggs: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Compute each slice's carry-over from the other slices, in at most two rows per slice."""
        summary = F.struct(
            *(agg.summary(self.place).alias(n) for n, agg in aggs.items())
        )
        summaries = self.heavy.groupBy(*group_cols, SLICE).agg(
            summary.alias("_summary")
        )
        if within:
            # Only the first and last groups in a slice can cross a slice boundary.
            by_slice = Window.partitionBy(*self.keys, SLICE)
            edges = F.min(within).over(by_slice), F.max(within).over(by_slice)
            summaries = summaries.withColumn("_edge", F.col(within).isin(*edges)).where(
                "_edge"
            )
        window = Window.partitionBy(*group_cols).orderBy(SLICE)
        carry_cols = (
            agg.carry(F.col("_summary")[n], window).alias(n) for n, agg in aggs.items()
        )
        return summaries.select(
            *group_cols, SLICE, F.struct(*carry_cols).alias("_carry")
        )


def _apply_duplicate_policy(rows: DataFrame, repeats: DuplicatePolicy) -> DataFrame:
    if repeats == "count":
        return rows.groupBy(*rows.columns).agg(F.count("*").alias(COPIES))
    return rows.distinct() if repeats == "drop" else rows


def _partition_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    repeats: DuplicatePolicy,
    n_rows: int,
) -> DataFrame:
    """Repartition by key. Deduplication reuses the sort that scans need anyway."""
    rows = repartition_by_row_count(rows, keys, n_rows)
    if repeats == "absent":
        return rows
    window = Window.partitionBy(*keys).orderBy(*order)
    rank = F.rank().over(window)
    dedup_cols = {"_first_copy": rank == F.row_number().over(window)}
    if repeats == "count":
        # The default range frame makes the running count include all ties with the current row.
        dedup_cols[COPIES] = F.count("*").over(window) - rank + 1
    return rows.withColumns(dedup_cols).where("_first_copy").drop("_first_copy")


def _assign_slice_ids(
    rows: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Assign each row a slice ID by binary search over its key's sorted boundaries (``_cuts``).

    The search is unrolled into one projection per bit so that it stays in generated code.
    """
    rows = rows.withColumns({SLICE: F.lit(0), "_place": F.struct(*order)})
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = F.col(SLICE) + (1 << bit)
        reached_boundary = F.get("_cuts", candidate - 1) <= F.col("_place")
        rows = rows.withColumn(
            SLICE, F.when(reached_boundary, candidate).otherwise(F.col(SLICE))
        )
    return rows.drop("_cuts", "_place")
