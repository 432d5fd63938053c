"""Arithmetic on ``timestamp_ntz`` values that does not depend on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` intervals from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.lit(unit))


def ticks(ts: Column, unit: timedelta) -> Column:
    """Return the index of the ``unit``-wide time bucket containing ``ts``, from the Unix epoch."""
    bucket_width = F.lit(unit // MICROSECOND)
    return F.call_function(
        "div", micros(ts) - F.pmod(micros(ts), bucket_width), bucket_width
    )


def micros(ts: Column) -> Column:
    """Convert a timestamp to epoch microseconds, which support Parquet data skipping."""
    return elapsed(_epoch(), ts, MICROSECOND)


def column_to_micros(df: DataFrame, col_name: str) -> Column:
    """Convert a ``timestamp`` or ``timestamp_ntz`` column to epoch microseconds."""
    is_tz_aware = isinstance(df.schema[col_name].dataType, TimestampType)
    return F.unix_micros(col_name) if is_tz_aware else micros(F.col(col_name))


def datetime_to_micros(dt: datetime) -> int:
    """Convert a timezone-aware Python datetime to epoch microseconds."""
    return (dt - datetime(1970, 1, 1, tzinfo=UTC)) // MICROSECOND


def from_micros(count: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``; the inverse of `micros`."""
    return _epoch() + F.lit(MICROSECOND) * count


def week_start(ts: Column) -> Column:
    """Return the Monday that starts the week containing ``ts``."""
    return F.trunc(ts.cast("date"), "week")


def is_late(max_delay: timedelta) -> Column:
    """Check whether a log row arrived more than ``max_delay`` after its event time."""
    return F.col("received_at") - F.col("ts") > F.lit(max_delay)
