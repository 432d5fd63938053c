"""Copies of complete logs, sorted by arrival time so that a stream can read them incrementally.

Spark reads whole files in modification-time order. If that is unrelated to arrival order, no
result can be emitted until the last file is read, and the entire log is buffered in state.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger import settings
from playledger.sources import filesystem
from playledger.sources.store import Store

_FILES_PER_SCAN_TASK = 4


@dataclass(frozen=True)
class SortedBacklog:
    """Sorted copies of a job's inputs. Each version covers the files added since the previous one."""

    store: Store

    def exists(self) -> bool:
        """Return whether a sorted copy has been published."""
        return self.store.n_versions() > 0

    def update(
        self, logs: Sequence[DataFrame], arrival_column: str, n_files: int
    ) -> list[str]:
        """Copy any new input files and return a glob for each log's sorted copy."""
        input_files = [log.inputFiles() for log in logs]
        latest_version = self.store.newest()
        copied_files = (
            latest_version.read_note()["files"]
            if latest_version
            else [[] for _ in logs]
        )
        new_files = [
            sorted(set(files) - set(old))
            for files, old in zip(input_files, copied_files)
        ]
        if any(new_files):
            with self.store.publish() as version:
                for index, (log, old, new) in enumerate(
                    zip(logs, copied_files, new_files)
                ):
                    new_rows = log.where(F.input_file_name().isin(new)) if old else log
                    _write_sorted_files(
                        new_rows,
                        arrival_column,
                        n_files,
                        version.path(f"input-{index}"),
                    )
                version.write_note(
                    files=[old + new for old, new in zip(copied_files, new_files)]
                )
        version_glob = (
            "{" + ",".join(version.name for version in self.store.versions()) + "}"
        )
        root = filesystem.escape_glob(self.store.root)
        return [
            filesystem.join(root, version_glob, f"input-{index}")
            for index in range(len(logs))
        ]


def _write_sorted_files(
    df: DataFrame, arrival_column: str, n_files: int, folder: str
) -> None:
    def parse_part_number(path: str) -> int:
        return int(path.rpartition("/")[2].split("-")[1])

    spark = df.sparkSession
    # A scan task buffers its rows until the shuffle write, and one split can contain very many.
    n_scan_tasks = max(
        n_files // _FILES_PER_SCAN_TASK, spark.sparkContext.defaultParallelism
    )
    with settings.overridden(spark, {"spark.sql.files.minPartitionNum": n_scan_tasks}):
        df.repartitionByRange(n_files, arrival_column).write.parquet(
            folder, compression="zstd"
        )
    pattern = filesystem.join(filesystem.escape_glob(folder), "part-*")
    part_files = filesystem.glob_paths(spark, pattern)
    filesystem.set_ascending_mtimes(spark, sorted(part_files, key=parse_part_number))
