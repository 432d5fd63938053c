"""Ingest the raw event stream into a clean table and a quarantine table."""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playledger.functions.constants import empty_table
from playledger.functions.tiers import ROW_POINTS
from playledger.games.events import EVENT_TYPES, is_type
from playledger.operators.records import lookup_default
from playledger.operators.sequences import holds
from playledger.plans.skew import MAX_BROADCAST_IDS, repartition_by_row_count
from playledger.sources import filesystem
from playledger.sources.tables import GAME_EVENTS, PIECE_KINDS
from playledger.streaming.job import LiveJob

CLEAN, QUARANTINE = "events", "quarantine"

_STORED_SCHEMA = (
    f"{GAME_EVENTS.schema}, status string, destination string, event_day date"
)

# With the v2 committer, each task commits its own files. The default committer would let a later
# micro-batch commit files left staged by a killed one, after deduplication has already run.
_FILE_COMMITTER_V2_CONF = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def with_status(events: DataFrame, kinds: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``ok``, or the first validation check that the event fails."""
    known_kinds = kinds.select("kind", F.lit(True).alias("known_kind"))
    status = (
        F.when(~holds(is_type(*EVENT_TYPES)), "bad_type")
        .when(is_type("lock") & ~F.col("known_kind"), "bad_kind")
        .when(
            is_type("lock") & ~holds(F.col("cleared").isin(0, *ROW_POINTS)),
            "bad_cleared",
        )
        .when(~holds(F.col("dt_ms") >= 0), "bad_dt")
        .otherwise("ok")
    )
    enriched = lookup_default(events, known_kinds, ["kind"], {"known_kind": False})
    return enriched.select(*events.columns, status.alias("status"))


class EventIngest(LiveJob):
    """Writes deduplicated events to ``tables/destination=<events or quarantine>/event_day=<day>``.

    An event can be redelivered arbitrarily late, so no watermark could bound deduplication state.
    Instead, each micro-batch is deduplicated against the day partitions it touches. This also
    makes it safe to retry a partially written micro-batch.
    """

    inputs = (GAME_EVENTS,)

    def __init__(self, spark: SparkSession, kinds: str, output: str) -> None:
        super().__init__(spark, output)
        self.kinds = kinds

    def table(
        self, destination: str = "*", days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read events from one or both tables. ``days`` limits file listing to those partitions."""
        day_glob = (
            "*" if days is None else "{" + ",".join(map(date.isoformat, days)) + "}"
        )
        root = self.path("tables")
        path_glob = filesystem.join(
            root, f"destination={destination}", f"event_day={day_glob}"
        )
        if not filesystem.glob_exists(self.spark, path_glob):
            return empty_table(self.spark, _STORED_SCHEMA)
        return (
            self.spark.read.schema(_STORED_SCHEMA)
            .option("basePath", root)
            .parquet(path_glob)
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return events.writeStream.foreachBatch(lambda batch, _: self.load(batch))

    def _stored_ids(self, batch: DataFrame, day_stats: list[Row]) -> DataFrame:
        """Return stored IDs that the batch may duplicate, given its row count and ID range per day.

        Days with few rows in the batch are semi-joined against a broadcast of those IDs, capped by
        row count. Only the remaining days are shuffled, after filtering to the batch's ID range.
        """
        n_sparse = bisect_right(
            list(accumulate(n for _, n, _, _ in day_stats)), MAX_BROADCAST_IDS
        )

        def read_ids(stats: list[Row]) -> DataFrame:
            days, _, min_ids, max_ids = zip(*stats)
            in_range = F.col("event_id").between(min(min_ids), max(max_ids))
            return self.table(days=days).select("event_id").where(in_range)

        id_dfs = [read_ids(day_stats[n_sparse:])] if day_stats[n_sparse:] else []
        if sparse_stats := day_stats[:n_sparse]:
            sparse_events = batch.where(
                F.col("event_day").isin([day for day, *_ in sparse_stats])
            )
            ids = F.broadcast(sparse_events.select("event_id"))
            id_dfs.append(read_ids(sparse_stats).join(ids, "event_id", "left_semi"))
        return reduce(DataFrame.union, id_dfs)

    def load(self, events: DataFrame) -> None:
        """Deduplicate the events and append those that are not already stored."""
        batch = events.withColumn("event_day", F.col("ts").cast("date"))
        per_day = batch.groupBy("event_day").agg(
            F.count("*"), F.min("event_id"), F.max("event_id")
        )
        day_stats = sorted(per_day.collect(), key=lambda row: row[1])
        if not day_stats:
            return
        by_id = repartition_by_row_count(
            batch, ["event_id"], sum(n for _, n, _, _ in day_stats)
        )
        new_df = by_id.distinct().join(
            self._stored_ids(batch, day_stats), "event_id", "left_anti"
        )
        destination = F.when(F.col("status") == "ok", CLEAN).otherwise(QUARANTINE)
        (
            with_status(new_df, PIECE_KINDS.read(self.spark, self.kinds))
            .withColumn("destination", destination)
            .hint("rebalance", "destination", "event_day")
            .write.partitionBy("destination", "event_day")
            .options(**_FILE_COMMITTER_V2_CONF)
            .mode("append")
            .parquet(self.path("tables"))
        )

    def results(self) -> DataFrame:
        """Count stored events and distinct players by day and status."""
        return (
            self.table()
            .groupBy("event_day", "status")
            .agg(
                F.count("*").alias("n_events"),
                F.count_distinct("player_id").alias("n_players"),
            )
        )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full log and return daily counts of clean and quarantined events."""
    return EventIngest.replay(spark, data_dir, PIECE_KINDS.path(data_dir))
