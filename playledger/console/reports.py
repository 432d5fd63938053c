"""Reports on the lines typed into live console sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.console.sessions import SENTINEL, is_sentinel, session_timeline
from playledger.functions.text import ascii_lower
from playledger.operators.sequences import mark_stopped, take_until
from playledger.operators.sketches import frequent_values
from playledger.sources.tables import CONSOLE_LINES

FREQUENT_SHARE = 0.002


def lines_until_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's lines up to and including its first sentinel."""
    lines_df = CONSOLE_LINES.load(spark, data_dir).select(
        "line_id", "session_id", "ts", "line_text"
    )
    truncated_df = take_until(
        session_timeline(lines_df), is_sentinel(), inclusive=True
    ).rows
    return truncated_df.select(
        "line_id", "session_id", "line_text", is_sentinel().alias("is_sentinel")
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's echoed output, close time and mistyped quit commands.

    Per-line metrics are computed first to avoid shuffling the line text.
    """
    normalized_text = ascii_lower(F.col("line_text"), remove=" \t!")
    metrics_df = CONSOLE_LINES.load(spark, data_dir).select(
        "session_id",
        "ts",
        "line_id",
        is_sentinel().alias("is_sentinel"),
        F.coalesce(F.length("line_text"), F.lit(0)).alias("length"),
        (normalized_text == SENTINEL.lstrip("!")).alias("means_quit"),
    )
    is_stopped = F.col("stopped")
    is_sentinel_line = F.col("is_sentinel")
    is_echoed = ~is_stopped & ~is_sentinel_line
    return (
        mark_stopped(session_timeline(metrics_df), is_sentinel_line)
        .rows.groupBy("session_id")
        .agg(
            F.min("ts").alias("started_at"),
            F.min(F.when(is_sentinel_line, F.col("ts"))).alias("closed_at"),
            F.count_if(is_echoed).alias("n_echoed"),
            F.count_if(is_stopped).alias("n_ignored"),
            F.sum(F.when(is_echoed, F.col("length")).otherwise(0)).alias("n_chars"),
            F.count_if(is_echoed & (F.col("length") == 0)).alias("n_empty"),
            F.count_if(is_echoed & F.col("means_quit")).alias("n_near_misses"),
        )
    )


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line texts that account for at least 0.2% of all typed lines."""
    frequent_df = frequent_values(
        CONSOLE_LINES.load(spark, data_dir), "line_text", FREQUENT_SHARE
    )
    return frequent_df.withColumnRenamed("count", "est_rows")
