"""Jobs that convert uploaded files and logged lines to text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.console.sessions import ECHO_TEMPLATE, SENTINEL
from playledger.functions.text import fill_template, rule_line
from playledger.operators.records import format_records
from playledger.sources import filesystem, text
from playledger.sources.scratch import scratch_folder
from playledger.sources.store import Store, Version
from playledger.sources.tables import CONSOLE_FILES, CONSOLE_LINES, CONVERSATIONS


def _read(
    spark: SparkSession, source: str, is_folder: bool, until: str | None = None
) -> text.TextReadResult:
    if is_folder:
        return text.read_folder(spark, source, until)
    return text.read_lines(CONSOLE_FILES.read(spark, source), until)


def echo_lines(lines: DataFrame) -> DataFrame:
    """Echo each numbered line followed by a separator, as ``file_id, out_no, out_line``."""
    output_lines = F.array(
        fill_template(ECHO_TEMPLATE, F.col("line_text")), rule_line()
    )
    exploded_df = lines.select(
        "file_id", "line_no", F.posexplode(output_lines).alias("part", "out_line")
    )
    out_no = 2 * F.col("line_no") + F.col("part")
    return exploded_df.select("file_id", out_no.alias("out_no"), "out_line")


def run_echo(
    spark: SparkSession, source: str, output: str, text_folder: bool = False
) -> Version:
    """Echo every input file up to its sentinel.

    ``source`` is a table of files, or a directory of text files if ``text_folder`` is set.
    Publishes ``transcripts`` (UTF-8 text with each line prefixed by its file id and line number)
    and the ``unreadable`` table.
    """
    lines, unreadable_df = _read(spark, source, text_folder, until=SENTINEL)
    transcripts_df = echo_lines(lines).select(
        F.concat_ws("\t", "file_id", "out_no", "out_line")
    )
    with Store(spark, output).publish() as version:
        transcripts_df.write.text(version.path("transcripts"))
        version.write("unreadable", unreadable_df)
    return version


def read_transcripts(version: Version) -> DataFrame:
    """Parse the output of `run_echo` into ``file_id`` (a string), ``out_no`` and ``out_line``."""
    fields = F.split("value", "\t", limit=3)
    return version.spark.read.text(version.path("transcripts")).select(
        fields[0].alias("file_id"),
        fields[1].cast("long").alias("out_no"),
        fields[2].alias("out_line"),
    )


def run_line_import(
    spark: SparkSession, source: str, output: str, text_folder: bool = False
) -> Version:
    """Load input files as numbered lines.

    See `run_echo` for ``source``. Publishes the tables ``lines`` and ``unreadable``.
    """
    lines, unreadable_df = _read(spark, source, text_folder)
    with Store(spark, output).publish() as version:
        version.write("lines", lines)
        version.write("unreadable", unreadable_df)
    return version


def run_line_export(spark: SparkSession, lines: str, output: str) -> Version:
    """Export deduplicated console lines as text, quarantining values that are not a single line."""
    deduplicated_df = (
        CONSOLE_LINES.read(spark, lines).select("line_id", "line_text").distinct()
    )
    return text.write_lines(deduplicated_df, "line_text", output, ids=["line_id"])


def file_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the echo transcript of every uploaded file, read from the output of `run_echo`."""
    version = run_echo(
        spark, CONSOLE_FILES.path(data_dir), scratch_folder(spark, "transcripts")
    )
    return read_transcripts(version).withColumn(
        "file_id", F.col("file_id").cast("long")
    )


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines that `run_line_import` reads from the uploaded files."""
    output = scratch_folder(spark, "file-lines")
    return run_line_import(spark, CONSOLE_FILES.path(data_dir), output).read("lines")


def exported_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each line text in the files written by `run_line_export`."""
    output = scratch_folder(spark, "export")
    run_line_export(spark, CONSOLE_LINES.path(data_dir), output)
    exported_df = text.read_files(spark, [filesystem.join(output, "lines")]).lines
    return exported_df.groupBy("line_text").agg(F.count("*").alias("n_lines"))


def rendered_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each chat turn as ``role: text`` followed by a separator line."""
    turns_df = format_records(
        CONVERSATIONS.load(spark, data_dir), "%s: %s", ["role", "text"]
    )
    return turns_df.select("conv_id", "turn", "rendered")
