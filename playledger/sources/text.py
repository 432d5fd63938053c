"""Line-based source and sink for plain UTF-8 text.

Lines end with LF, CRLF or a lone CR. Empty lines are kept and nothing is trimmed, including
byte order marks (BOMs). A file containing any invalid UTF-8 produces no lines.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.constants import empty_table
from playledger.plans.skew import broadcast_if_small
from playledger.sources import filesystem
from playledger.sources.scratch import materialize
from playledger.sources.store import Store, Version

MAX_WHOLE_FILE_BYTES = 64 * 2**20

_LINE_TERMINATOR_PATTERN = r"\r\n|\r|\n"
_INVALID_UTF8 = "invalid_utf8"

# The low bits of ``monotonically_increasing_id``, which hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1

# Part files written by `write_lines` include their version name.
_OUTPUT_PART_GLOB = f"part-{'[0-9]' * 8}_run_*.txt"

# File names that Hadoop decompresses, file names that Spark skips, and unescaped URI characters.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_HIDDEN_FILE_GLOB = "{[._]*,[^._]*._COPYING_}"
_URI_SAFE_CHARS = "/:@!$&'()*+,;="


class TextReadResult(NamedTuple):
    """``lines`` has ``file_id, line_no, line_text``; ``unreadable`` has ``file_id, reason``."""

    lines: DataFrame
    unreadable: DataFrame


def read_lines(files: DataFrame, until: str | None = None) -> TextReadResult:
    """Split files, given as rows of ``file_id`` and binary ``body``, into numbered lines.

    If ``until`` is set, each file is truncated before the first line equal to it. Numbering
    and truncation happen in the task that reads the file, without a shuffle.
    """
    content = F.col("body").cast("string")
    reason = F.when(content.isNull(), "no_body").when(
        ~F.is_valid_utf8(content), _INVALID_UTF8
    )
    split_files = files.where(reason.isNull()).withColumn(
        "parts", F.split(content, _LINE_TERMINATOR_PATTERN)
    )
    n_lines = F.size("parts") - (F.element_at("parts", -1) == "").cast("int")
    if until is not None:
        n_lines = F.least(
            n_lines, F.nullif(F.array_position("parts", until), F.lit(0)) - 1
        )
    lines = F.posexplode(F.slice("parts", 1, n_lines.cast("int"))).alias(
        "line_no", "line_text"
    )
    return TextReadResult(
        split_files.select("file_id", lines).withColumn(
            "line_no", F.col("line_no").cast("long")
        ),
        files.select("file_id", reason.alias("reason")).dropna(subset="reason"),
    )


def _list_hidden_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_id, reason`` for the hidden files and folders that Spark's readers skip."""
    parent_glob, hidden_paths = filesystem.escape_glob(folder), []
    while filesystem.glob_exists(spark, filesystem.join(parent_glob, "*")):
        hidden_paths += filesystem.glob_paths(
            spark, filesystem.join(parent_glob, _HIDDEN_FILE_GLOB)
        )
        parent_glob = filesystem.join(parent_glob, "[^._]*")
    # Names such as ``_day=1`` are partition folders, which Spark does read.
    ids = [
        quote(path, _URI_SAFE_CHARS)
        for path in hidden_paths
        if not re.search(r"/_[^/]*=[^/]*$", path)
    ]
    if not ids:
        return empty_table(spark, "file_id string, reason string")
    return spark.createDataFrame(pa.table({"file_id": ids})).withColumn(
        "reason", F.lit("hidden")
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    until: str | None = None,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> TextReadResult:
    """Read a folder with `read_files`, reporting every skipped file as unreadable.

    Names starting with a dot or an underscore are reported as ``hidden``. A hidden folder is
    reported once instead of file by file.
    """
    lines, unreadable = read_files(spark, [folder], until, max_whole_bytes)
    return TextReadResult(lines, unreadable.union(_list_hidden_paths(spark, folder)))


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    until: str | None = None,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> TextReadResult:
    """Recursively read ``paths`` into lines as in `read_lines`, using file URIs as ``file_id``.

    Small files are read whole and large ones in parallel splits, with the same result. Neither
    are materialized or shuffled. Files with a compression extension are reported as ``compressed``.
    """
    if not paths:
        return read_lines(empty_table(spark, "file_id string, body binary"))
    uri = F.col("_metadata.file_path").alias("file_id")
    patterns = [filesystem.escape_glob(path) for path in paths]
    is_uncompressed = ~F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    # Spark's line reader returns no lines for a file that contains only a BOM.
    is_large = is_uncompressed & (
        F.col("_metadata.file_size") > max(max_whole_bytes, len(BOM_UTF8))
    )
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(patterns)
    )
    small_files = files.where(is_uncompressed & ~is_large).select(
        uri, F.col("content").alias("body")
    )
    lines, unreadable = read_lines(small_files, until)
    unreadable = unreadable.union(
        files.where(~is_uncompressed).select(uri, F.lit("compressed"))
    )
    if not len(large_files := files.where(is_large).select(uri).toArrow()):
        return TextReadResult(lines, unreadable)

    raw_lines = _with_fixed_splits(spark).read.text(patterns, recursiveFileLookup=True)
    indexed_lines = raw_lines.where(is_large).select(
        uri,
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("place"),
        F.col("value").alias("line_text"),
    )
    large_result = _assign_line_numbers(
        _restore_byte_order_marks(indexed_lines, large_files), until
    )
    return TextReadResult(
        lines.union(large_result.lines), unreadable.union(large_result.unreadable)
    )


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with deterministic file splits and one split per task."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _restore_byte_order_marks(indexed_lines: DataFrame, files: pa.Table) -> DataFrame:
    """Restore the BOMs that Spark's line reader strips by checking each file's first three bytes."""
    spark = indexed_lines.sparkSession
    paths = map(unquote, files["file_id"].to_pylist())
    with ThreadPoolExecutor() as pool:
        has_bom = pool.map(
            lambda path: filesystem.file_starts_with(spark, path, BOM_UTF8), paths
        )
        bom_files = files.filter(list(has_bom))
    if not len(bom_files):
        return indexed_lines
    bom_lookup = spark.createDataFrame(bom_files).withColumn(
        "mark", F.lit(BOM_UTF8.decode())
    )
    bom = F.when((F.col("split") == 0) & (F.col("place") == 0), F.col("mark"))
    joined = indexed_lines.join(
        broadcast_if_small(bom_lookup, len(bom_files)), "file_id", "left"
    )
    return joined.withColumn("line_text", F.concat_ws("", bom, "line_text"))


def _assign_line_numbers(indexed_lines: DataFrame, until: str | None) -> TextReadResult:
    """Number lines in two scans. The first materializes one row of counts per split."""
    text, row_index, n_lines, split_offset = map(
        F.col, ("line_text", "place", "n_lines", "n_before")
    )
    file_window = Window.partitionBy("file_id")
    split_stats = materialize(
        indexed_lines.groupBy("file_id", "split")
        .agg(
            F.count("*").alias("n_lines"),
            F.min(F.when(text == F.lit(until), row_index)).alias("end"),
            F.bool_and(F.is_valid_utf8(text)).alias("is_valid"),
        )
        .withColumn(
            "n_before", F.sum(n_lines).over(file_window.orderBy("split")) - n_lines
        )
        .withColumn("end", F.min(split_offset + F.col("end")).over(file_window))
        .withColumn("is_valid", F.bool_and("is_valid").over(file_window))
    )
    lines = indexed_lines.join(
        broadcast_if_small(split_stats.where("is_valid")), ["file_id", "split"]
    )
    filtered_lines = lines.where(
        F.col("end").isNull() | (split_offset + row_index < F.col("end"))
    )
    invalid_files = split_stats.where(~F.col("is_valid")).select("file_id").distinct()
    return TextReadResult(
        filtered_lines.select(
            "file_id", (split_offset + row_index).alias("line_no"), "line_text"
        ),
        invalid_files.withColumn("reason", F.lit(_INVALID_UTF8)),
    )


def invalid_line_reason(text: Column) -> Column:
    """Return ``"null"``, ``"line_break"`` or ``"invalid_utf8"``, or null if the text round-trips."""
    reason = F.when(text.isNull(), "null").when(text.rlike(r"[\r\n]"), "line_break")
    return reason.when(~F.is_valid_utf8(text), _INVALID_UTF8)


def write_lines(
    df: DataFrame, column: str, output_dir: str, ids: Sequence[str] = ()
) -> Version:
    """Write a string column to ``<output_dir>/lines`` as text files with LF line endings.

    Values that are not a single valid line are quarantined with their ``ids`` in the ``set_aside``
    table. The text is written once and published through Spark's commit protocol. A rerun replaces
    the output by writing its own part files and then truncating those of earlier runs. No files
    are deleted, and files that this function did not write are left untouched.
    """
    spark = df.sparkSession
    folder = filesystem.join(output_dir, "lines")
    classified = df.select(
        *ids, column, invalid_line_reason(F.col(column)).alias("reason")
    )
    with Store(spark, output_dir).publish() as version:
        version.write("set_aside", classified.where(F.col("reason").isNotNull()))
        writer = (
            classified.where(F.col("reason").isNull())
            .select(column)
            .write.mode("append")
        )
        writer.option("mapreduce.output.basename", f"part-{version.name}").text(folder)
        part_glob = filesystem.join(filesystem.escape_glob(folder), _OUTPUT_PART_GLOB)
        for name in filesystem.matching_names(spark, part_glob):
            if version.name not in name:
                filesystem.truncate_file(spark, filesystem.join(folder, name))
    return version
