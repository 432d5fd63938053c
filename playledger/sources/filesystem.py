"""File system operations that Spark's readers and writers do not provide.

They use Hadoop's ``FileSystem`` API, so they work on any storage that Spark can read.
"""

import atexit
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a folder or a glob pattern."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every machine."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_folder_uri(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its URI for non-Hadoop clients, such as Arrow in a task.

    Mount points are resolved, and the ``s3a`` and ``s3n`` schemes are normalized to ``s3``.
    """
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    return re.sub(
        "^s3[an]:", "s3:", fs.resolvePath(hadoop_path).toUri().toASCIIString()
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, a folder tree, or all matches of a glob."""
    fs, hadoop_path = _resolve(spark, path)
    statuses = fs.globStatus(hadoop_path) or ()
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob, fetched from the JVM in a single call."""
    fs, hadoop_path = _resolve(spark, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return path_seq.mkString("\0").split("\0")


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basenames of the paths from `glob_paths`."""
    return [path.rpartition("/")[2] for path in glob_paths(spark, pattern)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    write_text(spark, path, "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def write_text_atomic(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write to a hidden file and rename it, so streaming readers never see a partial file."""
    fs, temp_path = _resolve(spark, join(folder, f".{name}"))
    write_text(spark, join(folder, f".{name}"), text)
    if not fs.rename(temp_path, _resolve(spark, join(folder, name))[1]):
        raise OSError(f"could not publish {name} in {folder}")


def set_ascending_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set ascending modification times, one second apart, if the file system supports it."""
    for mtime_seconds, path in enumerate(paths, int(time.time()) - len(paths)):
        fs, hadoop_path = _resolve(spark, path)
        fs.setTimes(hadoop_path, mtime_seconds * 1000, -1)


def truncate_file(spark: SparkSession, path: str) -> None:
    """Overwrite a file with an empty one."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, True).close()


def file_starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether a file starts with ``prefix``, without reading the whole file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(len(prefix))) == prefix


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, prefix: str = "temporary"
) -> Iterator[str]:
    """Create a randomly named folder under ``parent`` and delete it when the block exits."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        # A failed cleanup, e.g. after the JVM has shut down, must not fail the job.
        with suppress(Py4JError, ConnectionError):
            fs.delete(hadoop_path, True)


def create_process_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a `temporary_folder` that is deleted when this Python process exits."""
    exit_stack = ExitStack()
    atexit.register(exit_stack.close)
    return exit_stack.enter_context(temporary_folder(spark, parent, prefix))
