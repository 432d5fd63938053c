"""Streaming jobs for console sessions."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.console.sessions import ECHO_TEMPLATE, LINE_ORDER, is_sentinel
from playledger.operators.records import format_records
from playledger.sources.tables import CONSOLE_LINES
from playledger.streaming.event_time import EventTimeJob
from playledger.streaming.operators import stream_take_until
from playledger.streaming.shards import find_hot_keys, shard_count_column


class _SessionJob(EventTimeJob):
    inputs = (CONSOLE_LINES,)
    keys, followed_key = ("session_id",), "session_id"

    def needed(self, lines: DataFrame) -> list[DataFrame]:
        return [lines.drop("player_id")]

    def choose_layout(self, lines: DataFrame) -> dict[str, Any]:
        return {"busy": find_hot_keys(lines, "session_id", F.count_if(is_sentinel()))}

    def until_sentinel(self, lines: DataFrame, inclusive: bool) -> DataFrame:
        """Return each session's lines up to its first sentinel, including it if ``inclusive``."""
        lines = lines.drop(self.arrival)
        n_shards = shard_count_column("session_id", self.layout["busy"])
        stop_condition = is_sentinel()
        output_columns = ["line_id", "line_text"]
        return stream_take_until(
            lines,
            self.keys,
            LINE_ORDER,
            stop_condition,
            inclusive,
            n_shards,
            output_columns,
        )


class LiveTakeUntil(_SessionJob):
    """Emits each session's lines up to and including its sentinel, then closes it permanently."""

    output = "lines"
    output_schema = (
        "line_id bigint, session_id bigint, line_text string, is_sentinel boolean"
    )

    def transform(self, lines: DataFrame) -> DataFrame:
        session_lines = self.until_sentinel(lines, inclusive=True)
        sentinel_flag = is_sentinel()
        return session_lines.select(
            "line_id", "session_id", "line_text", sentinel_flag.alias("is_sentinel")
        )


class LiveEcho(_SessionJob):
    """Echoes each session's lines before its sentinel, then closes it permanently."""

    output = "transcript"
    output_schema = "line_id bigint, session_id bigint, rendered string"

    def transform(self, lines: DataFrame) -> DataFrame:
        session_lines = self.until_sentinel(lines, inclusive=False)
        formatted_lines = format_records(session_lines, ECHO_TEMPLATE, ["line_text"])
        return formatted_lines.select("line_id", "session_id", "rendered")


def live_lines_until_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `LiveTakeUntil` and return each session's on-time lines through its sentinel."""
    return LiveTakeUntil.replay(spark, data_dir)


def live_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `LiveEcho` and return the echo of each on-time line before its session's sentinel."""
    return LiveEcho.replay(spark, data_dir)
