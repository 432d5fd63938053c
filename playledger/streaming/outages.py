"""Outage detection: repeated alarms while a source sends no data, and a recovery when it resumes.

There are few sources, each with many rows. No alarm can occur between rows less than one interval
apart, so each task pre-aggregates to the first and last row per source and interval before the
shuffle. The stateful operator's input therefore scales with elapsed time rather than data volume.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.clock import MICROSECOND, column_to_micros
from playledger.operators.sequences import holds
from playledger.sources.store import Store
from playledger.sources.tables import CONSOLE_LINES, GAME_EVENTS, PASSWORD_ATTEMPTS
from playledger.streaming.arrivals import EventTime
from playledger.streaming.event_time import IDLE_INPUT_TIMEOUT, EventTimeJob
from playledger.streaming.ordered import TIME, Rows, StatefulRule, State, in_order

ALARM_INTERVAL = timedelta(minutes=15)

# How far past the last row monitoring continues when the job is finished.
FINAL_WAIT = timedelta(hours=1)

# The column that identifies the source within each feed.
ORIGIN_COLUMNS = {
    GAME_EVENTS: "app_version",
    PASSWORD_ATTEMPTS: "channel",
    CONSOLE_LINES: None,
}


def _select_boundary_events(
    stream: DataFrame, keys: Sequence[str], interval: int
) -> DataFrame:
    event_time = EventTime.of(stream)
    time_us = event_time.micros
    bucketed_df = stream.select(
        *keys,
        (time_us - F.pmod(time_us, interval)).alias("_span"),
        time_us.alias("_at"),
    )
    bounds_df = bucketed_df.select(
        *keys, F.col("_at").alias("_at_min"), F.col("_at").alias("_at_max")
    )
    output_cols = bounds_df.columns

    def aggregate_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by([*keys, "_span"], use_threads=False)
            yield from grouped.aggregate([("_at", "min"), ("_at", "max")]).select(
                output_cols
            ).to_batches()

    boundary_time = F.explode(F.array_distinct(F.array("_at_min", "_at_max")))
    boundary_df = bucketed_df.mapInArrow(aggregate_bounds, bounds_df.schema).withColumn(
        "_at", boundary_time
    )
    return boundary_df.select(
        *keys, event_time.derived(F.timestamp_micros("_at"), event_time.field.name)
    )


def _build_outage_rule(interval: int) -> StatefulRule:
    """Build a rule that emits a row for each outage with new alarms or a recovery.

    Each row has the start time, the previous and current alarm counts, and the end time (0 if the
    outage is ongoing).
    """

    def advance(state: State, rows: Rows, watermark: int) -> Rows:
        starts = (
            np.append(state["heard_at"], rows[TIME])
            if state["heard_at"]
            else rows[TIME]
        )
        n_due = (np.append(starts[1:] - 1, watermark) - starts) // interval
        n_emitted = np.append(state["n_alarms"], 0 * starts[1:])
        ends = np.append(starts[1:], 0)
        state |= {"heard_at": starts[-1], "n_alarms": n_due[-1]}
        should_emit = (n_due > n_emitted) | ((n_due > 0) & (ends > 0))
        gaps = {"_since": starts, "_n_told": n_emitted, "_n_due": n_due, "_until": ends}
        return {name: values[should_emit] for name, values in gaps.items()}

    def next_alarm_time(state: State) -> int | None:
        return (
            state["heard_at"] + (state["n_alarms"] + 1) * interval
            if state["heard_at"]
            else None
        )

    outputs = ["_since", "_n_told", "_n_due", "_until"]
    return StatefulRule(
        {}, {"heard_at": 0, "n_alarms": 0}, outputs, advance, next_alarm_time
    )


def stream_outages(
    stream: DataFrame, keys: Sequence[str], time_col: str, interval: timedelta
) -> DataFrame:
    """Detect outages in a stream watermarked on ``time_col``.

    Returns ``keys, signal_at, signal, silent_since, n_alarms``. Each row resets its key's timer,
    which emits an ``alarm`` after every ``interval`` unless the key has a row at exactly that time.
    The key's first row after an alarm emits a ``recovery``.
    """
    event_time = EventTime.of(stream)
    interval_us = interval // MICROSECOND
    if interval_us < 1:
        raise ValueError("the interval must be positive")
    outages_df = in_order(
        _select_boundary_events(stream, keys, interval_us),
        keys,
        [],
        _build_outage_rule(interval_us),
    )
    start_us, n_due, end_us, signal_no = map(
        F.col, ("_since", "_n_due", "_until", "_number")
    )
    signal_numbers = F.sequence(F.col("_n_told") + 1, n_due + (end_us > 0).cast("long"))
    is_alarm = signal_no <= n_due
    time_type = stream.schema[time_col].dataType
    signal_at = F.when(is_alarm, start_us + signal_no * interval_us).otherwise(end_us)
    return outages_df.withColumn("_number", F.explode(signal_numbers)).select(
        *keys,
        event_time.restored(signal_at, time_type).alias("signal_at"),
        F.when(is_alarm, "alarm").otherwise("recovery").alias("signal"),
        event_time.restored(start_us, time_type).alias("silent_since"),
        F.least(signal_no, n_due).alias("n_alarms"),
    )


class LiveOutages(EventTimeJob):
    """Emits an alarm for every ``interval`` that a source is idle, and reports each recovery.

    A source is identified by its feed and origin (a client version, a channel, or null). The job
    uses arrival time, so no row is late. While it runs, alarms continue even if all feeds are idle.
    """

    inputs = tuple(ORIGIN_COLUMNS)
    time = "received_at"
    sources: Sequence[str] = ("feed", "origin")
    output = "signals"
    output_schema = (
        "feed string, origin string, signal_at timestamp_ntz, signal string, "
        "silent_since timestamp_ntz, n_alarms bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        interval: timedelta = ALARM_INTERVAL,
        patience: timedelta = IDLE_INPUT_TIMEOUT,
    ) -> None:
        super().__init__(spark, output, timedelta(), patience)
        self.interval, self._ending = interval, Store(spark, self.path("ending"))

    def needed(self, *feeds: DataFrame) -> list[DataFrame]:
        return [
            df.select(
                F.lit(table.name).alias("feed"),
                (F.col(origin_col) if origin_col else F.lit(None).cast("string")).alias(
                    "origin"
                ),
                self.time,
            )
            for df, (table, origin_col) in zip(feeds, ORIGIN_COLUMNS.items())
        ]

    def transform(self, *feeds: DataFrame) -> DataFrame:
        events_df = reduce(DataFrame.unionByName, feeds)
        return stream_outages(events_df, self.sources, self.time, self.interval)

    def finish(self, *paths: str) -> Self:
        self._prepare(paths)
        # Drain the input first: the end time is unknown until the last row has been read.
        self._drain(paths, self._disorder(paths))
        return super().finish(*paths)

    def end(self) -> int:
        """Return the latest row's time plus `FINAL_WAIT`, persisted to stay fixed on restart."""
        if not self._ending.n_versions():
            with self._ending.publish() as version:
                version.write_note(
                    end=self.note().get("newest", 0) + FINAL_WAIT // MICROSECOND
                )
        return self._ending.latest().read_note()["end"]

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        if self._ending.n_versions():
            # The watermark has millisecond precision, so it slightly overshoots the end time.
            signals_df = batch.withColumn("at", F.col("result.signal_at"))
            batch = signals_df.where(
                ~holds(column_to_micros(signals_df, "at") > self.end())
            )
        super().publish(batch, batch_id)


class StreamOutageMonitor(LiveOutages):
    """A `LiveOutages` job over named, caller-supplied ``feeds``, so its methods take no paths.

    Every stream must have the ``keys`` that identify its sources and a ``time_col`` to order by.
    """

    inputs = ()
    output_schema = None

    def __init__(
        self,
        feeds: Mapping[str, DataFrame],
        keys: Sequence[str],
        time_col: str,
        output: str,
        interval: timedelta = ALARM_INTERVAL,
        patience: timedelta = IDLE_INPUT_TIMEOUT,
    ) -> None:
        self._feeds = dict(feeds)
        super().__init__(self.streams()[0].sparkSession, output, interval, patience)
        self.sources = ("feed", *keys)
        self.time = time_col
        self.arrival = time_col

    def streams(self) -> list[DataFrame]:
        return [df.withColumn("feed", F.lit(name)) for name, df in self._feeds.items()]

    def needed(self, *feeds: DataFrame) -> list[DataFrame]:
        return [df.select(*self.sources, self.time) for df in feeds]


def live_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the three feeds through `LiveOutages` and return all alarms and recoveries."""
    return LiveOutages.replay(spark, data_dir)
