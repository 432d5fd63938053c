"""Event-time streaming jobs that tolerate out-of-order data and account for every input row.

Each job is a single Structured Streaming query. Spark tracks a watermark per input, uses the
minimum as the global watermark, and stores all state in the query's checkpoint. The sink appends
each micro-batch's results to one table and its rejected rows to another.
"""

import json
import math
from abc import abstractmethod
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playledger import settings
from playledger.functions.clock import (
    MICROSECOND,
    MILLISECOND,
    datetime_to_micros,
    column_to_micros,
)
from playledger.sources import filesystem
from playledger.sources.scratch import cached
from playledger.sources.store import Store, schema_of
from playledger.sources.tables import Table
from playledger.streaming.arrivals import (
    ALLOWED_DELAY,
    EVENT_TIME,
    REASON,
    screen,
    watermark_delay,
)
from playledger.streaming.backlog import SortedBacklog
from playledger.streaming.job import CHECKPOINT, LiveJob
from playledger.streaming.shards import max_batch_bytes
from playledger.streaming.ticks import IdleInputHeartbeat, Ticks

IDLE_INPUT_TIMEOUT = timedelta(minutes=1)

_MAX_EVENT_TIME = 2**60
_GROUPS_PER_PARTITION = 32
_PARTITIONS_PER_CORE = 4
_FILES_PER_TASK = 2


class EventTimeJob(LiveJob):
    """A streaming job that waits up to ``delay`` for out-of-order rows.

    Every row is either processed or recorded in `late_rows` with one of these reasons:

    - ``late``: its ``arrival`` is more than ``delay`` after its ``time``.
    - ``incomplete``: one of those timestamps, or one of the ``keys``, is null.
    - ``out_of_order``: it was read after the watermark had passed its event time.

    If ``patience`` is set, a job run with `start` advances the watermark of any input that has
    been idle for that long. Otherwise, the job waits for every input.

    A job that processes rows in order per ``followed_key`` reads a skewed backlog in smaller
    micro-batches, so that its hottest key or key shard fits in one task. The batch size is
    recomputed on every start. If the first run backfills large logs whose files are out of order or
    too large for a micro-batch, they are staged in a `SortedBacklog` in the output directory.

    Every state partition and state group adds overhead to each micro-batch, but a batch only holds
    what the cores can process at once. If such a job starts with complete logs, its state is
    therefore partitioned by core count. Long-running jobs and jobs on autoscaling clusters use all
    shuffle partitions.
    """

    output: str
    output_schema: str | None = None
    keys: Sequence[str] = ()
    followed_key: str | None = None
    time, arrival = "ts", "received_at"
    patience: timedelta | None = None

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        delay: timedelta = ALLOWED_DELAY,
        patience: timedelta | None = None,
    ) -> None:
        super().__init__(spark, output)
        self.delay, self.patience = delay, patience or self.patience
        self.ticks = Ticks(spark, self.path("ticks"))
        self.backlog = SortedBacklog(Store(spark, self.path("backlog")))
        self._copied: dict[str, Table] = {}
        self.layout: dict[str, Any] = {}
        self.batch_bytes = settings.trigger_bytes(spark)

    def needed(self, *streams: DataFrame) -> Sequence[DataFrame]:
        """Prune each input to the required data. Nothing else is shuffled, stored or rejected."""
        return streams

    @abstractmethod
    def transform(self, *on_time: DataFrame) -> DataFrame:
        """Build the result stream from the watermarked rows of each input."""

    def choose_layout(self, *logs: DataFrame) -> dict[str, Any]:
        """Choose the state layout from the files present at first start. Persisted as `layout`."""
        return {}

    def streams(self, *paths: str) -> list[DataFrame]:
        return [table.stream(self.spark, path) for table, path in self._tables(paths)]

    def writer(
        self, *streams: DataFrame, disorder: timedelta = timedelta()
    ) -> DataStreamWriter:
        return self._writer_of_needed(*self.needed(*streams), disorder=disorder)

    def _writer_of_needed(
        self, *streams: DataFrame, disorder: timedelta
    ) -> DataStreamWriter:
        names = _input_names(streams)
        screen_args = (self.time, self.keys, self.delay, self.arrival)
        screened = [
            screen(stream, *screen_args, name=name, ticks=heartbeats, disorder=disorder)
            for stream, name, heartbeats in zip(
                streams, names, self.ticks.streams(names)
            )
        ]
        n_groups = self.layout.get("state_groups") or settings.state_groups(self.spark)
        with settings.overridden(self.spark, {settings.STATE_GROUPS: n_groups}):
            results = self.transform(*(on_time for on_time, _ in screened))
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        classified = reduce(union_by_name, (df for _, df in screened))
        row = F.struct(*classified.drop(EVENT_TIME, REASON).columns).alias("row")
        arrival_micros = column_to_micros(classified, self.arrival).alias("arrived")
        combined = union_by_name(
            results.select(F.struct("*").alias("result")),
            classified.select(
                row, arrival_micros, F.unix_micros(EVENT_TIME).alias("time"), REASON
            ),
        )
        return combined.writeStream.foreachBatch(self.publish)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        """Idempotently append a micro-batch's results and rejected rows."""
        label, reason = f"batch-{batch_id}", F.col(REASON)
        if self.store.holds(label):
            # Spark only commits a micro-batch's state when its rows are consumed.
            batch.write.format("noop").mode("append").save()
            return
        metrics = Observation()
        start_micros = datetime_to_micros(datetime.now(UTC))
        drop_reason = F.when(
            F.col("time") <= self._watermark_for_late_rows(batch_id), "out_of_order"
        )
        output_df = (
            batch.observe(
                metrics,
                F.max(F.when(reason.isNull(), F.col("arrived"))).alias("newest"),
            )
            .select("result", "row", F.coalesce(reason, drop_reason).alias(REASON))
            .dropna(how="all", subset=["result", REASON])
        )
        results = output_df.dropna(subset="result").select("result.*")
        rejected = output_df.dropna(subset=REASON).select("row.*", REASON)
        rejected = rejected.withColumn("reason", reason).drop(REASON)
        with cached(output_df), self.store.publish(label) as version:
            results.write.parquet(version.path(self.output))
            rejected.write.parquet(version.path("late"))
            metadata = self.note() | {
                "results": schema_of(results),
                "late": schema_of(rejected),
            }
            if (max_arrival := metrics.get["newest"]) is not None:
                for name, value in (
                    ("newest", max_arrival),
                    ("lead", max_arrival - start_micros),
                ):
                    metadata[name] = max(value, metadata.get(name, value))
            version.write_note(**metadata)

    def results(self) -> DataFrame:
        schema = self.output_schema or self.store.latest().read_note()["results"]
        return self.store.appended(self.output, schema)

    def late_rows(self) -> DataFrame:
        """Return the distinct rejected rows with their ``reason``."""
        return self.store.appended(
            "late", self.store.latest().read_note()["late"]
        ).distinct()

    def launch(self, writer: DataStreamWriter, **trigger: object) -> StreamingQuery:
        with self._in_state_partitions():
            return super().launch(writer, **trigger)

    def start(self, *paths: str, **trigger: object) -> StreamingQuery:
        if self.backlog.exists():
            raise ValueError(
                "a backfill of unordered logs goes on with finish() or catch_up()"
            )
        self._prepare(paths)
        streams = self._paced_streams(paths)
        query = self.launch(self.writer(*streams), **trigger)
        if self.patience is not None:
            listener_args = query, self.ticks, _input_names(streams), self.patience
            self.spark.streams.addListener(
                IdleInputHeartbeat(*listener_args, lambda: self.note().get("lead"))
            )
        return query

    def catch_up(self, *paths: str) -> Self:
        """Process all available files. On the first run, they may be in any order."""
        self._prepare(paths)
        if self.backlog.exists():
            paths = self._sorted(paths)
            return self._drain(paths, self._disorder(paths))
        return self._drain(paths, timedelta() if self.note() else self._disorder(paths))

    def finish(self, *paths: str) -> Self:
        """Process the remaining files, in any order, then advance the watermark to `end`."""
        self._prepare(paths, complete=True)
        if self.backlog.exists() or self._needs_sorting(paths):
            paths = self._sorted(paths)
        # The final heartbeat may share a batch with the last files, but must not precede them.
        if not (paths and self._fit_one_batch(paths)):
            self._drain(paths, self._disorder(paths))
        margin = watermark_delay(self.delay) + MILLISECOND
        self.ticks.add(
            _input_names(self.streams(*paths)), self.end() + margin // MICROSECOND
        )
        return self._drain(paths)

    def backfill(self, *archives: str) -> Self:
        return self.finish(*archives)

    def end(self) -> int:
        """Return the event time, in microseconds, to which `finish` advances the watermark."""
        return _MAX_EVENT_TIME

    def note(self) -> dict[str, Any]:
        """Return the table schemas, ``newest`` arrival time and max ``lead`` over wall time."""
        latest_version = self.store.newest()
        return latest_version.read_note() if latest_version else {}

    def _watermark_for_late_rows(self, batch_id: int) -> int:
        """Return the previous batch's watermark in microseconds, Spark's cutoff for late rows."""
        if batch_id == 0:
            return 0
        offset_path = filesystem.join(
            self.path(CHECKPOINT), "offsets", str(batch_id - 1)
        )
        _, metadata_json, *_ = filesystem.read_text(
            self.spark, offset_path
        ).splitlines()
        return json.loads(metadata_json)["batchWatermarkMs"] * 1000

    def _tables(self, paths: Sequence[str]) -> list[tuple[Table, str]]:
        """Pair each path with its table: either an input or its copy in the `backlog`."""
        sources = zip(self.inputs, paths, strict=True)
        return [(self._copied.get(path, table), path) for table, path in sources]

    def _logs(self, paths: Sequence[str]) -> list[DataFrame]:
        return [table.read(self.spark, path) for table, path in self._tables(paths)]

    def _prepare(self, paths: Sequence[str], complete: bool = False) -> None:
        """Load or initialize the checkpoint's state layout, and size this run's micro-batches."""
        layout_store = Store(self.spark, self.path("layout"))
        existing = layout_store.newest()
        self.layout = (
            existing.read_note() if existing else self.choose_layout(*self._logs(paths))
        )
        self._size_batches(paths)
        if not existing:
            # Do this last: a session may not know its core count until it has run a task.
            with layout_store.publish() as version:
                version.write_note(**self._state_spread(complete), **self.layout)
            self.layout = layout_store.latest().read_note()

    def _state_spread(self, complete: bool) -> dict[str, int]:
        """Return the group count for new state, and its partition count if below the session's."""
        parallelism = settings.shuffle_partitions(self.spark)
        overrides = {}
        if (
            complete
            and self.followed_key is not None
            and not settings.is_elastic(self.spark)
        ):
            n_cores = self.spark.sparkContext.defaultParallelism
            if parallelism > _PARTITIONS_PER_CORE * n_cores:
                overrides["state_partitions"] = _PARTITIONS_PER_CORE * n_cores
            parallelism = min(parallelism, n_cores)
        n_groups = settings.state_groups(
            self.spark, _GROUPS_PER_PARTITION * parallelism
        )
        return {"state_groups": n_groups, **overrides}

    def _in_state_partitions(self) -> AbstractContextManager[None]:
        n_partitions = self.layout.get("state_partitions")
        overrides = (
            {"spark.sql.shuffle.partitions": n_partitions} if n_partitions else {}
        )
        return settings.overridden(self.spark, overrides)

    def _size_batches(self, paths: Sequence[str]) -> None:
        self.batch_bytes = settings.trigger_bytes(self.spark)
        if self.followed_key is not None:
            key = self.followed_key
            hot_keys = self.layout.get("busy", ())
            with self._in_state_partitions():
                self.batch_bytes = min(
                    max_batch_bytes(
                        log, filesystem.total_bytes(self.spark, path), key, hot_keys
                    )
                    for log, path in zip(self._logs(paths), paths)
                )

    def _needs_sorting(self, paths: Sequence[str]) -> bool:
        """Return whether a first run must sort the logs to read them in bounded time ranges."""
        if self.followed_key is None or self._fit_one_batch(paths):
            return False
        has_checkpoint = filesystem.glob_exists(
            self.spark, filesystem.escape_glob(self.path(CHECKPOINT))
        )
        if has_checkpoint or self._n_tasks_filled(paths) <= 1:
            return False
        sizes = (
            log.agg(F.max("_metadata.file_size")).first()[0]
            for log in self._logs(paths)
        )
        return (
            self._disorder(paths) > self.delay
            or max(filter(None, sizes)) > self.batch_bytes
        )

    def _n_tasks_filled(self, paths: Sequence[str]) -> int:
        """Estimate the number of tasks needed to process the largest log."""
        spark = self.spark
        n_rows = max(log.count() for log in self._logs(paths))
        n_bytes = max(filesystem.total_bytes(spark, path) for path in paths)
        n_tasks = max(
            n_rows / settings.task_rows(spark), n_bytes / settings.task_bytes(spark)
        )
        return min(math.ceil(n_tasks), n_rows)

    def _sorted(self, paths: Sequence[str]) -> list[str]:
        """Stage the data selected by `needed` in the `backlog` and return the staged paths."""
        n_files = _FILES_PER_TASK * max(self._n_tasks_filled(paths), 1)
        logs = self.needed(*self._logs(paths))
        staged_paths = self.backlog.update(logs, self.arrival, n_files)
        for table, log, staged_path in zip(self.inputs, logs, staged_paths):
            self._copied[staged_path] = Table(table.name, schema_of(log))
        self._size_batches(staged_paths)
        return staged_paths

    def _paced_streams(
        self, paths: Sequence[str], fraction: float = 1
    ) -> list[DataFrame]:
        rate_limit_conf = {
            settings.TRIGGER_BYTES: max(int(self.batch_bytes * fraction), 1)
        }
        with settings.overridden(self.spark, rate_limit_conf):
            return self.streams(*paths)

    def _streams_in_step(self, paths: Sequence[str]) -> list[DataFrame]:
        """Rate-limit inputs in proportion to size, since rows read ahead are buffered in state."""
        if self.followed_key is None or self._fit_one_batch(paths):
            return self._paced_streams(paths)
        sizes = [filesystem.total_bytes(self.spark, path) for path in paths]
        return [
            self._paced_streams(paths, size / max(sizes))[i]
            for i, size in enumerate(sizes)
        ]

    def _drain(self, paths: Sequence[str], disorder: timedelta = timedelta()) -> Self:
        build_writer = (
            self._writer_of_needed if self._copied.keys() & set(paths) else self.writer
        )
        writer = build_writer(*self._streams_in_step(paths), disorder=disorder)
        self.launch(writer, availableNow=True).awaitTermination()
        return self

    def _fit_one_batch(self, paths: Sequence[str]) -> bool:
        return all(
            filesystem.total_bytes(self.spark, path) <= self.batch_bytes
            for path in paths
        )

    def _disorder(self, paths: Sequence[str]) -> timedelta:
        """Return the max out-of-order arrival delay across files, or zero if they fit one batch."""
        if self._fit_one_batch(paths):
            return timedelta()
        delays = (
            _max_out_of_order_delay(log, column_to_micros(log, self.arrival))
            for log in self._logs(paths)
        )
        return max(delays) * MICROSECOND


def _input_names(streams: Sequence[DataFrame]) -> list[str]:
    return [f"input-{index}" for index in range(len(streams))]


def _max_out_of_order_delay(log: DataFrame, arrival_micros: Column) -> int:
    """Return the largest backward jump in arrival time between files, in microseconds.

    Spark reads files in modification-time order and breaks ties arbitrarily.
    """
    modified_at = F.unix_millis("_metadata.file_modification_time").alias("written")
    # Hash the path, because min/max on a string column would force a sort-based aggregation.
    path_hash = F.xxhash64("_metadata.file_path")
    file_stats = log.groupBy(modified_at).agg(
        F.min(arrival_micros).alias("oldest"),
        F.max(arrival_micros).alias("newest"),
        (F.min(path_hash) < F.max(path_hash)).alias("tied"),
    )
    preceding = Window.orderBy("written").rowsBetween(Window.unboundedPreceding, -1)
    max_seen = F.greatest(
        F.max("newest").over(preceding), F.when(F.col("tied"), F.col("newest"))
    )
    delays = file_stats.select((max_seen - F.col("oldest")).alias("step"))
    return delays.agg(F.greatest(F.max("step"), F.lit(0))).first()[0]


class StreamJob(EventTimeJob):
    """An `EventTimeJob` over caller-supplied streams, so its methods take no paths.

    ``transform`` takes one watermarked stream for each of ``streams`` and returns the results.
    """

    inputs = ()
    output = "results"

    def __init__(
        self,
        streams: Sequence[DataFrame],
        transform: Callable[..., DataFrame],
        output: str,
        time: str,
        keys: Sequence[str] = (),
        delay: timedelta = ALLOWED_DELAY,
        arrival: str | None = None,
        patience: timedelta | None = None,
    ) -> None:
        super().__init__(streams[0].sparkSession, output, delay, patience)
        self.time = time
        self.keys = keys
        self.arrival = arrival or time
        self._streams = list(streams)
        self._transform = transform

    def streams(self) -> list[DataFrame]:
        return self._streams

    def transform(self, *on_time: DataFrame) -> DataFrame:
        return self._transform(*on_time)
