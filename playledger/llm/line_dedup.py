"""Corpus-wide passage deduplication using sliding windows of lines.

Uses only built-in Spark functions. Windows are shuffled as 128-bit hashes, and each text is
shuffled once, to join it with the list of its duplicate windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.corpus import deduplicate_by_id
from playledger.plans.skew import with_group_aggregates
from playledger.sources.scratch import materialize, staged

WINDOW_LINES = 3
PASSAGE_WORDS = 50

_WHITESPACE = " \t\r\f\v"


def _windows(docs: DataFrame, n_lines: int) -> DataFrame:
    """Return each window's ``doc_id``, hashes ``high, low``, and line range ``[first, end)``."""

    def hash_line(line: Column, line_idx: Column) -> Column:
        high = F.xxhash64(line).alias("high")
        low = F.xxhash64(F.lit(1), line).alias("low")
        # Limit the split: the exact word count is irrelevant once it exceeds PASSAGE_WORDS.
        n_words = F.size(F.split(line, f"[{_WHITESPACE}]+", PASSAGE_WORDS + 1)).alias(
            "n_words"
        )
        return F.when(line != "", F.struct(line_idx.alias("at"), high, low, n_words))

    def build_window(lines: list[Column]) -> Column:
        is_long = sum(line["n_words"] for line in lines) > PASSAGE_WORDS
        fields = F.struct(
            F.xxhash64(*(line["high"] for line in lines)).alias("high"),
            F.xxhash64(*(line["low"] for line in lines)).alias("low"),
            lines[0]["at"].alias("first"),
            (lines[-1]["at"] + 1).alias("end"),
        )
        return F.when(
            lines[-1].isNotNull() & (is_long | (len(lines) == n_lines)), fields
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    hashed = docs.select(
        "doc_id", F.array_compact(F.transform(trimmed, hash_line)).alias("lines")
    )
    line_cols = [f"line_{offset}" for offset in range(n_lines)]
    shifted = (
        F.slice("lines", offset + 1, F.array_size("lines")) for offset in range(n_lines)
    )
    line_groups = hashed.select(
        "doc_id", F.inline(F.arrays_zip(*shifted)).alias(*line_cols)
    )
    windows = (
        build_window([F.col(name) for name in line_cols[: n + 1]])
        for n in range(n_lines)
    )
    return line_groups.select("doc_id", F.inline(F.array(*windows))).dropna(
        subset="first"
    )


def _find_repeated_windows(windows: DataFrame) -> DataFrame:
    """Return the sorted ``firsts`` and ``ends`` of each document's previously seen windows."""
    position = F.struct("doc_id", "first")
    repeated = with_group_aggregates(
        windows,
        ["high", "low"],
        "doc_id",
        F.col("n") > 1,
        n=F.count("*"),
        earliest=F.min(position),
    )
    bounds = (
        F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
        for bound in ("first", "end")
    )
    return repeated.where(position != F.col("earliest")).groupBy("doc_id").agg(*bounds)


def _lines_outside_windows(lines: Column, starts: Column, ends: Column) -> Column:
    """Return the lines not covered by any window. Overlapping windows leave no gap.

    ``starts`` and ``ends`` are sorted independently, which also handles nested windows: a line is
    uncovered exactly when the number of windows ended equals the number started.
    """
    gaps = F.zip_with(
        F.array_prepend(ends, 0),
        F.array_append(starts, F.size(lines)),
        lambda end, start: F.slice(lines, end + 1, F.greatest(start - end, F.lit(0))),
    )
    return F.coalesce(F.flatten(gaps), lines)


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate passages from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds. A window is ``window_lines`` consecutive non-blank lines, or
    fewer if they contain more than `PASSAGE_WORDS` whitespace-separated words. Lines are trimmed
    for comparison. A window's first occurrence, ordered by ``doc_id`` and then line number, is the
    original. Every line covered by a later occurrence is removed, even within the same document,
    including blank lines inside the window. All other lines are unchanged.

    A document with all its lines removed is returned with an empty text. Null texts stay null and
    have zero lines. Texts too short for a window and rows with a null id are returned unchanged.
    Rows are deduplicated by id (see `deduplicate_by_id`). Long texts are not truncated. Other
    columns are preserved unless an added column has the same name. Empty input returns no rows.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    docs = deduplicate_by_id(docs).drop("n_lines", "n_removed")
    with staged(_windows(docs.dropna(subset="doc_id"), window_lines)) as windows:
        duplicate_windows = materialize(_find_repeated_windows(windows))

    lines, kept_lines = F.col("lines"), F.col("kept")
    n_lines, n_kept = (
        F.coalesce(F.array_size(array), F.lit(0)) for array in (lines, kept_lines)
    )
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        # Force a shuffle hash join: the arrays grow with the corpus but compress so well that
        # Spark would otherwise broadcast them.
        .join(duplicate_windows.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn(
            "kept", _lines_outside_windows(lines, F.col("firsts"), F.col("ends"))
        )
        .withColumn(
            "row", F.col("row").withField("text", F.array_join(kept_lines, "\n"))
        )
        .select(
            "row.*",
            n_lines.cast("long").alias("n_lines"),
            (n_lines - n_kept).cast("long").alias("n_removed"),
        )
    )
