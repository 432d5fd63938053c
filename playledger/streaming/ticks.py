"""Heartbeats that advance the watermark while inputs are idle.

Spark advances a watermark only on input. A job therefore reads an extra source, a directory of
*ticks*, each of which marks some of its inputs as complete up to a given time. Ticks are stored
as files, so they are replayed after a failure like any other input.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryIdleEvent,
    QueryProgressEvent,
    QueryTerminatedEvent,
)

from playledger.functions.clock import datetime_to_micros
from playledger.sources import filesystem

_TICKS_PER_IDLE_TIMEOUT = 4


@dataclass(frozen=True)
class Ticks:
    """File-backed tick source for one streaming job."""

    spark: SparkSession
    folder: str

    def streams(self, inputs: Sequence[str]) -> list[DataFrame]:
        """Return a stream of tick times (microseconds) per input, all sharing one source."""
        filesystem.make_folder(self.spark, self.folder)
        reader = self.spark.readStream.schema("inputs array<string>, micros bigint")
        ticks = reader.json(filesystem.escape_glob(self.folder))
        return [
            ticks.where(F.array_contains("inputs", name)).select("micros")
            for name in inputs
        ]

    def add(self, inputs: Sequence[str], micros: int) -> None:
        """Write a tick marking ``inputs`` as complete up to the arrival time ``micros``."""
        tick = json.dumps({"inputs": list(inputs), "micros": micros})
        filesystem.write_text_atomic(
            self.spark, self.folder, f"{uuid.uuid4().hex}.json", tick
        )


class IdleInputHeartbeat(StreamingQueryListener):
    """Emits ticks for the inputs of a running query that are idle for longer than ``patience``.

    An input counts as idle only when Spark reports that it had nothing to read, so neither a
    backlog nor a slow micro-batch is mistaken for idleness. An idle query reports every ten seconds.

    ``get_clock_offset`` returns the microseconds by which arrival times are known to be ahead of
    the wall clock, or None before the first row. Ticks lag the adjusted clock by ``patience``,
    which is therefore the maximum delay allowed for a row to reach its input.
    """

    def __init__(
        self,
        query: StreamingQuery,
        ticks: Ticks,
        inputs: Sequence[str],
        patience: timedelta,
        get_clock_offset: Callable[[], int | None],
    ) -> None:
        self._run_id = query.runId
        self._ticks = ticks
        self._patience = patience
        self._lead = get_clock_offset
        self._ticked = datetime.now(UTC)
        self._heard = dict.fromkeys(inputs, self._ticked)

    def _beat(self, timestamp: str, heard: Collection[str]) -> None:
        now = datetime.fromisoformat(timestamp)
        self._heard |= dict.fromkeys(heard, now)
        idle_inputs = [
            name
            for name, last_seen in self._heard.items()
            if now - last_seen > self._patience
        ]
        is_due = (
            idle_inputs
            and now - self._ticked >= self._patience / _TICKS_PER_IDLE_TIMEOUT
        )
        if is_due and (clock_offset := self._lead()) is not None:
            self._ticks.add(
                idle_inputs, datetime_to_micros(now - self._patience) + clock_offset
            )
            self._ticked = now

    def onQueryStarted(self, event: object) -> None:
        """Do nothing: the query starts before this listener is registered."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if str(event.progress.runId) == self._run_id:
            metrics = event.progress.observedMetrics
            active_inputs = [
                name for name in self._heard if name in metrics and metrics[name].n_read
            ]
            self._beat(event.progress.timestamp, active_inputs)

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        if str(event.runId) == self._run_id:
            self._beat(event.timestamp, heard=())

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) == self._run_id:
            self._ticks.spark.streams.removeListener(self)
