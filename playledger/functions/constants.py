"""Small parameter lists as literal expressions, so that parameter sweeps need no join."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def constant_rows(col_names: Sequence[str], rows: Iterable[Sequence[object]]) -> Column:
    """Build a generator expression that emits ``rows`` as ``col_names`` for each input row."""
    structs = (
        F.struct(*(F.lit(v).alias(n) for n, v in zip(col_names, row))) for row in rows
    )
    return F.inline(F.array(*structs))


def constant_table(
    spark: SparkSession, col_names: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a single-partition DataFrame from literal rows."""
    return spark.range(1, numPartitions=1).select(constant_rows(col_names, rows))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_array = F.lit(None).cast(f"array<struct<{schema}>>")
    return spark.range(0).select(F.inline(null_array)).limit(0)
