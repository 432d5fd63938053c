"""Base class for starting, resuming and backfilling streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playledger import settings
from playledger.sources import filesystem
from playledger.sources.scratch import Materializer, scratch_folder, workspace
from playledger.sources.store import Store, Version
from playledger.sources.tables import Table

CHECKPOINT = "_checkpoint"

# On a local filesystem, Spark's default manager spawns several processes per checkpoint file.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


class LiveJob(ABC):
    """A streaming job that stores its tables and checkpoint under one ``output`` directory.

    Its methods take one path per table in ``inputs``: a landing directory for Parquet files.
    Restarting a job on the same paths resumes it from its checkpoint.
    """

    inputs: ClassVar[tuple[Table, ...]]

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.store = Store(spark, output)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's transformation and sink."""

    @abstractmethod
    def results(self) -> DataFrame:
        """Return the results written so far."""

    def path(self, name: str) -> str:
        """Return the path of a subdirectory of the job's output."""
        return filesystem.join(self.store.root, name)

    def streams(self, *paths: str) -> list[DataFrame]:
        """Read the job's inputs as streaming DataFrames."""
        return [
            table.stream(self.spark, path)
            for table, path in zip(self.inputs, paths, strict=True)
        ]

    def launch(self, writer: DataStreamWriter, **trigger: object) -> StreamingQuery:
        """Start a query using the job's checkpoint location."""
        writer = writer.option("checkpointLocation", self.path(CHECKPOINT))
        is_local = filesystem.qualify_path(self.spark, self.store.root).startswith(
            "file:"
        )
        with settings.overridden(
            self.spark, _LOCAL_CHECKPOINT_CONF if is_local else {}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def start(self, *paths: str, **trigger: object) -> StreamingQuery:
        """Start the job; ``trigger`` is passed on to ``DataStreamWriter.trigger``."""
        return self.launch(self.writer(*self.streams(*paths)), **trigger)

    def catch_up(self, *paths: str) -> Self:
        """Process all available files, then stop."""
        self.start(*paths, availableNow=True).awaitTermination()
        return self

    def backfill(self, *archives: str) -> Self:
        """Run the job over complete logs. Calling it again resumes an interrupted run."""
        return self.catch_up(*archives)

    @classmethod
    def replay(
        cls, spark: SparkSession, data_dir: str, *lookup_paths: str
    ) -> DataFrame:
        """Backfill the logs in ``data_dir`` into a scratch directory and return the results."""
        job = cls(spark, *lookup_paths, scratch_folder(spark, cls.__name__))
        return job.backfill(*(table.path(data_dir) for table in cls.inputs)).results()

    def into_store(
        self,
        stream: DataFrame,
        write_batch: Callable[[Version, DataFrame, Materializer], None],
    ) -> DataStreamWriter:
        """Build an idempotent sink that publishes each micro-batch of a stateless stream once.

        ``write_batch`` also receives a `workspace`, which reads a batch back in the job's session.
        """

        def publish(batch: DataFrame, batch_id: int) -> None:
            label = f"batch-{batch_id}"
            if not self.store.holds(label):
                with workspace(self.spark) as materialize, self.store.publish(
                    label
                ) as version:
                    write_batch(version, batch, materialize)

        return stream.writeStream.foreachBatch(publish)
