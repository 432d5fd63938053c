"""Intermediate results, stored in the cluster's shared checkpoint folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from playledger.settings import CHECKPOINT_DIR, overridden
from playledger.sources import filesystem

Materializer = Callable[[DataFrame], DataFrame]

_COALESCE_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_application_folders: dict[tuple[str, str], str] = {}


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="playledger-"))
    return context.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    key = _shared_folder(spark), f"playledger-{spark.sparkContext.applicationId}"
    if key not in _application_folders:
        _application_folders.setdefault(
            key, filesystem.create_process_temp_folder(spark, *key)
        )
    return _application_folders[key]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted on process exit."""
    return filesystem.join(_application_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary folder under the shared folder, scoped to a ``with`` block."""
    return filesystem.temporary_folder(spark, _application_folder(spark))


def write_and_read_back(
    rows: DataFrame, path: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back, using ``read_session`` if given."""
    rows.write.parquet(path)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by writing them as a table.

    Unlike ``DataFrame.checkpoint``, the result gives the optimizer accurate size statistics,
    and supports column pruning and cheap counts.
    """
    return write_and_read_back(rows, scratch_folder(rows.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize` function whose tables are deleted when the ``with`` block exits."""
    with temporary_folder(spark) as folder:
        yield lambda rows: write_and_read_back(
            rows, filesystem.join(folder, uuid.uuid4().hex), spark
        )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary table that is deleted when the ``with`` block exits."""
    with workspace(rows.sparkSession) as materializer:
        yield materializer(rows)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist DataFrames within a ``with`` block. Lineage is kept, so lost blocks are recomputed."""
    try:
        for df in frames:
            with overridden(df.sparkSession, _COALESCE_CACHED_PARTITIONS):
                df.persist()
        yield
    finally:
        for df in frames:
            df.unpersist()
