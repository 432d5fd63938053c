"""Sentinel detection, output format and line ordering for echo console sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.plans.timeline import Timeline

# The line that ends a session, and the template used to echo all other lines.
SENTINEL = "!quit"
ECHO_TEMPLATE = "출력된 문장: %s"

LINE_ORDER = ("ts", "line_id")


def is_sentinel() -> Column:
    """Check whether ``line_text`` exactly matches the sentinel. The result is never null."""
    return F.col("line_text").eqNullSafe(SENTINEL)


def session_timeline(
    lines_df: DataFrame, sized_like: DataFrame | None = None
) -> Timeline:
    """Build a timeline of each session's deduplicated lines, ordered by timestamp and line id."""
    return Timeline.of(lines_df, ["session_id"], LINE_ORDER, sized_like=sized_like)
