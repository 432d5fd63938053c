"""Archive console logs as sorted daily text files, with an index for session lookups.

A day's archive consists of the files in ``text/archive_day=<day>``, ordered by the part numbers in
their names. Lines are sorted by session, timestamp and id. The sort spreads a large day or session
across many files. Only the digest for each day and session runs in a single task, because SHA-256
is sequential, and it streams its input. All I/O uses Spark's readers and writers, so any storage
backend works.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.console.sessions import LINE_ORDER
from playledger.operators.temporal import as_of_join
from playledger.plans.skew import skew_join
from playledger.plans.timeline import Timeline, total
from playledger.sources import filesystem, text
from playledger.sources.scratch import scratch_folder, staged
from playledger.sources.store import Store, Version
from playledger.sources.tables import CONSOLE_LINES

DAY_COLUMN = "archive_day"

_ENTRY_KEY = [DAY_COLUMN, "session_id"]
_FILE_KEY = [DAY_COLUMN, "file_name"]
_EMPTY_DIGEST = sha256().hexdigest()


def _hash_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = sha256()
    for batch in batches:
        lines = batch["content"].cast(pa.large_binary())
        last_indices = np.flatnonzero(batch["is_last"])
        _, offsets, content = lines.buffers()
        offsets = np.frombuffer(offsets, np.int64)[lines.offset :]
        digests = []
        *boundaries, end = offsets[[0, *last_indices + 1, len(lines)]]
        for start, stop in zip(boundaries, boundaries[1:]):
            hasher.update(content[start:stop])
            digests.append(hasher.hexdigest())
            hasher = sha256()
        hasher.update(content[boundaries[-1] : end])
        yield batch.select(_ENTRY_KEY).take(last_indices).append_column(
            "digest", pa.array(digests, "string")
        )


def _compute_digests(lines: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Compute the SHA-256 ``digest`` of the ordered lines for each day and session."""
    entry_window = Window.partitionBy(*_ENTRY_KEY).orderBy(*order_cols)
    flagged_df = lines.withColumn(
        "is_last", F.lead(F.lit(False), default=True).over(entry_window)
    )
    content = F.concat("line_text", F.lit("\n")).cast("binary").alias("content")
    sorted_df = flagged_df.sortWithinPartitions(*_ENTRY_KEY, *order_cols).select(
        *_ENTRY_KEY, "is_last", content
    )
    return sorted_df.mapInArrow(
        _hash_entries, f"{DAY_COLUMN} date, session_id bigint, digest string"
    )


def _index(validated_df: DataFrame) -> DataFrame:
    is_archived = F.col("reason").isNull()
    line_bytes = F.when(is_archived, F.octet_length("line_text") + 1).otherwise(0)
    entries_df = validated_df.groupBy(*_ENTRY_KEY).agg(
        F.count_if(is_archived).alias("n_lines"),
        F.count("reason").alias("n_set_aside"),
        F.sum(line_bytes).alias("n_bytes"),
    )
    daily_timeline = Timeline.of(
        entries_df, [DAY_COLUMN], ["session_id"], repeats="absent"
    )
    cumulative_df = daily_timeline.scan(
        _lines=total(F.col("n_lines")), _bytes=total(F.col("n_bytes"))
    ).rows
    return cumulative_df.join(
        _compute_digests(validated_df.where(is_archived), LINE_ORDER),
        _ENTRY_KEY,
        "left",
    ).select(
        *_ENTRY_KEY,
        "n_lines",
        "n_set_aside",
        (F.col("_lines") - F.col("n_lines")).alias("first_line"),
        (F.col("_bytes") - F.col("n_bytes")).alias("first_byte"),
        "n_bytes",
        F.coalesce("digest", F.lit(_EMPTY_DIGEST)).alias("digest"),
    )


def _read_archived_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``archive_day, file_name, line_no, line_text``, numbered within each readable file."""
    day, file_name = (
        F.regexp_extract("file_id", f"{DAY_COLUMN}=([^/]+)/([^/]+)$", group)
        for group in (1, 2)
    )
    path_cols = {DAY_COLUMN: day.try_cast("date"), "file_name": file_name}
    return text.read_files(spark, paths).lines.withColumns(path_cols).drop("file_id")


def _compute_file_offsets(lines: DataFrame) -> DataFrame:
    """Return each file's line count (``n_lines``) and line offset within its day (``n_before``)."""
    part_numbers = (
        F.regexp_substr("file_name", F.lit(pattern))
        for pattern in (r"\d+", r"\d+(?=\.txt$)")
    )
    day_window = Window.partitionBy(DAY_COLUMN).orderBy(
        *(n.try_cast("long") for n in part_numbers), "file_name"
    )
    files_df = lines.groupBy(*_FILE_KEY).agg(F.count("*").alias("n_lines"))
    return files_df.withColumn(
        "n_before", F.sum("n_lines").over(day_window) - F.col("n_lines")
    )


def _with_archive_line_numbers(lines: DataFrame, files_df: DataFrame) -> DataFrame:
    joined_df = skew_join(lines, files_df, _FILE_KEY, "inner")
    return joined_df.withColumn("line_no", F.col("line_no") + F.col("n_before"))


def find_digest_mismatches(archive: Version) -> DataFrame:
    """Return ``archive_day, session_id, expected, found`` where the text differs from the index.

    ``expected`` and ``found`` are digests. Lines that match no index entry have a null session id.
    """
    index_df = archive.read("index")
    lines = _read_archived_lines(archive.spark, [archive.path("text")])
    lines = _with_archive_line_numbers(lines, _compute_file_offsets(lines)).select(
        DAY_COLUMN, "line_no", "line_text"
    )
    starts_df = index_df.where(F.col("n_lines") > 0).withColumn(
        "ts", F.col("first_line")
    )
    probe_df = lines.withColumn("ts", F.col("line_no"))
    session_lines_df = as_of_join(
        probe_df, "line_no", starts_df, "first_line", [DAY_COLUMN], "session_id"
    )
    actual_df = _compute_digests(session_lines_df, ["line_no"]).withColumnRenamed(
        "digest", "found"
    )
    joined_df = index_df.select(*_ENTRY_KEY, F.col("digest").alias("expected")).join(
        actual_df, _ENTRY_KEY, "full"
    )
    return joined_df.fillna(_EMPTY_DIGEST).where(F.col("expected") != F.col("found"))


def fetch_session(archive: Version, session_id: int) -> DataFrame:
    """Return a session's ``archive_day, line_no, line_text``, reading only files containing it."""
    first_line = F.col("first_line")
    end_line = F.col("end_line")
    entries_df = archive.read("index").where(F.col("session_id") == session_id)
    ranges_df = entries_df.select(
        DAY_COLUMN, first_line, (first_line + F.col("n_lines")).alias("end_line")
    )
    overlaps = F.greatest(first_line, "n_before") < F.least(
        end_line, F.col("n_before") + F.col("n_lines")
    )
    files_df = archive.read("files").join(ranges_df, DAY_COLUMN).where(overlaps)
    text_dir = archive.path("text")
    file_keys = files_df.select(*_FILE_KEY).collect()
    paths = [
        filesystem.join(text_dir, f"{DAY_COLUMN}={day}", name)
        for day, name in file_keys
    ]
    lines = _with_archive_line_numbers(
        _read_archived_lines(archive.spark, paths), files_df
    )
    session_lines_df = lines.where(F.col("line_no").between(first_line, end_line - 1))
    return session_lines_df.select(DAY_COLUMN, "line_no", "line_text").sort(
        DAY_COLUMN, "line_no"
    )


def run_archive(spark: SparkSession, lines: str, output: str) -> Version:
    """Archive console lines as sorted daily text and publish after read-back verification.

    Publishes ``text`` and the tables ``index`` (each session's offset, size and digest per day),
    ``files``, and ``set_aside`` (rejected rows that cannot be written as a single line).
    """
    source_df = CONSOLE_LINES.read(spark, lines).select(
        "session_id", *LINE_ORDER, "line_text"
    )
    derived_cols = {
        DAY_COLUMN: F.col("ts").cast("date"),
        "reason": text.invalid_line_reason(F.col("line_text")),
    }
    with staged(source_df.distinct().withColumns(derived_cols)) as validated_df, Store(
        spark, output
    ).publish() as version:
        sorted_df = validated_df.where(F.col("reason").isNull()).sort(
            *_ENTRY_KEY, *LINE_ORDER
        )
        sorted_df.select(DAY_COLUMN, "line_text").write.partitionBy(DAY_COLUMN).text(
            version.path("text")
        )
        version.write("set_aside", validated_df.dropna(subset="reason"))
        version.write("index", _index(validated_df))
        version.write(
            "files",
            _compute_file_offsets(_read_archived_lines(spark, [version.path("text")])),
        )
        if not version.write("mismatches", find_digest_mismatches(version)).isEmpty():
            raise OSError(
                f"the archive differs from its index; see {version.path('mismatches')}"
            )
    return version


def archive_mismatches(spark: SparkSession, archive: str) -> DataFrame:
    """Find mismatches between the text and the index in the latest archive version."""
    return find_digest_mismatches(Store(spark, archive).latest())


def archived_session(spark: SparkSession, archive: str, session_id: str) -> DataFrame:
    """Return one session's lines from the latest archive version."""
    return fetch_session(Store(spark, archive).latest(), int(session_id))


def archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's location in the verified daily archives written by `run_archive`."""
    output = scratch_folder(spark, "archive")
    return run_archive(spark, CONSOLE_LINES.path(data_dir), output).read("index")
