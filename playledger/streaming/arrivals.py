"""Split a stream into watermarked on-time rows and a side output of late or incomplete rows.

Lateness depends only on the row: its arrival time is more than ``delay`` after its event time.
Late rows are filtered out before any stateful operator. The watermark trails *arrival* time by
``delay``, so in a stream ordered by arrival it never drops an on-time row, and results do not
depend on micro-batch boundaries.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import DataType, StructField, TimestampType

from playledger.functions.clock import (
    MICROSECOND,
    MILLISECOND,
    from_micros,
    column_to_micros,
)

ALLOWED_DELAY = timedelta(hours=1)

EVENT_TIME, REASON = "_event_time", "_reason"

# Spark's watermark starts at the Unix epoch and would drop older rows, such as those from an
# unset clock. `EVENT_TIME` is therefore shifted forward by exactly 2,000 years.
_EVENT_TIME_OFFSET_MICROS = timedelta(days=730_485) // MICROSECOND

_WATERMARK_KEY = "spark.watermarkDelayMs"


class Arrivals(NamedTuple):
    """Two views of a stream, both with the `EVENT_TIME` column.

    ``on_time`` is watermarked. ``judged`` contains every row with its rejection `REASON`:
    ``late``, ``incomplete`` if a timestamp or key is missing, or null if the row is accepted.
    """

    on_time: DataFrame
    judged: DataFrame

    @property
    def set_aside(self) -> DataFrame:
        """The late and incomplete rows, for writing to a side output."""
        return self.judged.dropna(subset=REASON).drop(EVENT_TIME)


@dataclass(frozen=True)
class EventTime:
    """The watermarked event-time column of a stream."""

    field: StructField

    @classmethod
    def of(cls, stream: DataFrame) -> Self:
        """Find the column that was watermarked by `screen` or ``withWatermark``."""
        for field in stream.schema:
            if _WATERMARK_KEY in field.metadata:
                return cls(field)
        raise ValueError(
            "the stream needs a watermark, from screen() or withWatermark()"
        )

    @property
    def micros(self) -> Column:
        """The event time in microseconds, with the same offset as the watermark."""
        return F.unix_micros(self.field.name)

    def derived(self, timestamp: Column, name: str) -> Column:
        """Copy the watermark metadata to ``timestamp``, which must not precede this event time."""
        return timestamp.alias(
            name, metadata={_WATERMARK_KEY: self.field.metadata[_WATERMARK_KEY]}
        )

    def restored(self, micros: Column, target_type: DataType) -> Column:
        """Convert event-time microseconds to either timestamp type, removing any offset."""
        if self.field.name == EVENT_TIME:
            micros = micros - _EVENT_TIME_OFFSET_MICROS
        return (
            F.timestamp_micros
            if isinstance(target_type, TimestampType)
            else from_micros
        )(micros)


def _to_offset_timestamp(micros: Column) -> Column:
    return F.timestamp_micros(micros + _EVENT_TIME_OFFSET_MICROS)


def watermark_delay(delay: timedelta) -> timedelta:
    """Return the smallest Spark watermark delay that keeps a row exactly ``delay`` behind."""
    return (delay // MILLISECOND + 1) * MILLISECOND


def screen(
    stream: DataFrame,
    time_column: str,
    keys: Sequence[str] = (),
    delay: timedelta = ALLOWED_DELAY,
    arrival: str | None = None,
    *,
    name: str = "arrivals",
    ticks: DataFrame | None = None,
    disorder: timedelta = timedelta(),
) -> Arrivals:
    """Route late and incomplete rows to a side output, and watermark the remaining rows.

    ``time_column`` and ``arrival`` name columns of either timestamp type; without ``arrival`` no
    row is late. The stream must be ordered by arrival to within ``disorder``. ``ticks`` is a
    heartbeat stream with one column of microseconds, which advance the watermark as if a row had
    arrived at that time. Row counts are reported as observed metrics under ``name``, which must
    be unique within a query; see `summarize_row_counts`.
    """
    event_micros = column_to_micros(stream, time_column)
    arrival_micros = column_to_micros(stream, arrival or time_column)
    is_incomplete = reduce(or_, map(F.isnull, [event_micros, arrival_micros, *keys]))
    is_late = arrival_micros - event_micros > delay // MICROSECOND
    rejection_reason = F.when(is_incomplete, "incomplete").when(is_late, "late")
    classified = stream.withColumns(
        {EVENT_TIME: _to_offset_timestamp(event_micros), REASON: rejection_reason}
    )

    reason = F.col(REASON)
    watermark_time = F.when(
        reason.isNull(), _to_offset_timestamp(arrival_micros - disorder // MICROSECOND)
    )
    timestamped = classified.withColumn("_now", watermark_time)
    if ticks is not None:
        heartbeats = ticks.select(_to_offset_timestamp(ticks[0]).alias("_now"))
        timestamped = timestamped.unionByName(heartbeats, allowMissingColumns=True)
    timestamped = timestamped.withWatermark(
        "_now", f"{watermark_delay(delay) // MILLISECOND} milliseconds"
    )

    # observe() blocks predicate pushdown, so no filter can drop a heartbeat before the watermark.
    is_on_time = reason.isNull() & F.col(EVENT_TIME).isNotNull()
    observed = timestamped.observe(
        name,
        F.count_if(is_on_time | reason.isNotNull()).alias("n_read"),
        F.count_if(reason == "incomplete").alias("n_incomplete"),
        F.count_if(reason == "late").alias("n_late"),
    )
    event_time = EventTime.of(timestamped).derived(F.col(EVENT_TIME), EVENT_TIME)
    return Arrivals(
        observed.where(is_on_time).select(*stream.columns, event_time), classified
    )


def summarize_row_counts(reports: Iterable[StreamingQueryProgress]) -> Counter:
    """Sum a query's row-count metrics across its progress reports.

    Of the ``n_read`` input rows, ``n_incomplete`` and ``n_late`` went to the side output,
    ``n_out_of_order`` were dropped by the watermark, and ``n_copies`` were duplicates. The rest
    are still buffered or appear in operator-specific metrics such as ``n_passed`` and ``n_cut``.
    """
    totals = Counter()
    for report in reports:
        for metrics in report.observedMetrics.values():
            totals.update(metrics.asDict())
        for operator in report.stateOperators:
            totals["n_out_of_order"] += operator.numRowsDroppedByWatermark
            totals["n_copies"] += operator.customMetrics.get(
                "numDroppedDuplicateRows", 0
            )
    return totals
