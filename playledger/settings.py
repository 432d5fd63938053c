"""Spark session settings used by the library, and a session builder for its entry points."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SLICE_ROWS = "spark.playledger.sliceRows"
BUCKETS = "spark.playledger.buckets"
TRIGGER_BYTES = "spark.playledger.triggerBytes"
TASK_BYTES = "spark.playledger.taskBytes"
TASK_ROWS = "spark.playledger.taskRows"
STATE_GROUPS = "spark.playledger.stateGroups"

_DEFAULT_SLICE_ROWS = 100_000
_DEFAULT_TASK_BYTES = 256 * 2**20
_DEFAULT_TASK_ROWS = 500_000
_DEFAULT_STATE_GROUPS = 1_024


def slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a key is never worth splitting."""
    return int(spark.conf.get(SLICE_ROWS, str(_DEFAULT_SLICE_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_bypass_merge_partitions(spark: SparkSession) -> int:
    """Return the maximum partition count for which a shuffle can skip buffering and sorting."""
    return int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def is_elastic(spark: SparkSession) -> bool:
    """Return whether dynamic allocation is enabled, making the current core count unreliable."""
    return spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"


def buckets(spark: SparkSession) -> int:
    """Return the number of hash buckets for newly created tables."""
    return int(spark.conf.get(BUCKETS, str(shuffle_partitions(spark))))


def task_bytes(spark: SparkSession) -> int:
    """Return the approximate limit on input bytes per task in a micro-batch."""
    return int(spark.conf.get(TASK_BYTES, str(_DEFAULT_TASK_BYTES)))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows for a task to sort or buffer, regardless of compression."""
    return int(spark.conf.get(TASK_ROWS, str(_DEFAULT_TASK_ROWS)))


def state_groups(spark: SparkSession, default: int = _DEFAULT_STATE_GROUPS) -> int:
    """Return the number of key groups for streaming state, which is fixed for a checkpoint."""
    return int(spark.conf.get(STATE_GROUPS, str(default)))


def trigger_bytes(spark: SparkSession) -> int:
    """Return the approximate input bytes per micro-batch; remaining files wait for the next."""
    default = task_bytes(spark) * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(TRIGGER_BYTES, str(default)))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the jobs' tested settings; the caller sets master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Capturing each expression's call site doubles the number of JVM calls in every batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
