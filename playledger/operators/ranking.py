"""Exact ranks and medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.plans.timeline import Timeline, total


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in every input partition first, so few rows are shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= n)


def lower_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight: str
) -> DataFrame:
    """Return the ``median`` of ``value_col`` per key, taking the lower of two middle values.

    ``histogram`` has one row per key and value, with its frequency in the ``weight`` column.
    """
    group_sizes = histogram.groupBy(*keys).agg(F.sum(weight).alias("_size"))
    cumulative_counts = (
        Timeline.of(histogram, keys, [value_col], repeats="absent")
        .scan(_reached=total(F.col(weight)))
        .attach(group_sizes)
    )
    upper_half = cumulative_counts.rows.where(2 * F.col("_reached") >= F.col("_size"))
    return upper_half.groupBy(*keys).agg(F.min(value_col).alias("median"))
