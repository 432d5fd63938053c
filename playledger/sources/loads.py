"""Split a stored log into the incremental loads in which it was ingested.

Spark cannot push ``timestamp_ntz`` filters down to Parquet, so each load would scan the whole log.
Instead, one pass records the modification time range and path range of each load's files. A load
reads only the files within both ranges; the path range still prunes files after a bulk copy.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.clock import week_start


def split_by_week(log: DataFrame) -> dict[date, DataFrame]:
    """Return a DataFrame per non-empty ``received_at`` week, keyed by its Monday, oldest first."""
    received = F.col("received_at")
    metadata = F.unix_micros("_metadata.file_modification_time"), F.col(
        "_metadata.file_path"
    )
    ranges = log.groupBy(week_start(received)).agg(
        *(F.array(F.min(c), F.max(c)) for c in metadata)
    )
    return {
        week: log.where(
            metadata[0].between(*mtimes)
            & metadata[1].between(*paths)
            & (week_start(received) == week)
        )
        for week, mtimes, paths in sorted(ranges.collect())
    }


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield ``submit(func, *args)``, which runs a write in the background while a load continues.

    On exit, the block waits for all submitted writes and raises if any of them failed.
    """
    futures = []
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        yield lambda func, *args: futures.append(pool.submit(with_session(func), *args))
    for future in futures:
        future.result()
