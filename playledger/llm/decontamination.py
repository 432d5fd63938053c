"""Benchmark contamination detection using an Aho-Corasick automaton.

The benchmark's questions and answers are broadcast, and each worker builds one `WindowMatcher`
over their words. Each document is scanned map-side in a single pass, and its matches are mapped
back to offsets in the original text.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.corpus import sanitized_text
from playledger.llm.tasks import annotate_texts, cache_per_worker
from playledger.llm.window_matcher import WindowMatcher
from playledger.plans.skew import heavy_keys, skew_join_with_heavy_keys
from playledger.sources.scratch import materialize

WINDOW_WORDS = 13
MAX_AUTOMATON_BYTES = 16 * 2**20

# Fixed overhead per item, because even the shortest item needs the memory of one window.
_ITEM_BYTES = 64

_PASSAGES_SCHEMA = (
    "array<struct<start:bigint,end:bigint,first_word:bigint,end_word:bigint>>"
)
_MATCHES_SCHEMA = f"n_words bigint, passages {_PASSAGES_SCHEMA}, item_ids array<string>"


def _extract_benchmark_items(benchmark: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return distinct ``item_id, text`` rows for the benchmark fields, with text as UTF-8 bytes."""
    texts = F.array(*(F.make_valid_utf8(field).cast("binary") for field in fields))
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(texts).alias("text")
    )
    return items.dropna(subset="text").distinct()


def _scan_documents(docs: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    build_matcher = partial(WindowMatcher, window_words=window_words)
    get_matcher = cache_per_worker(docs.sparkSession, items.toArrow(), build_matcher)
    return annotate_texts(
        docs, lambda texts: get_matcher().scan(texts), _MATCHES_SCHEMA
    )


def _merge_passages(passages: Column) -> Column:
    """Sort passages and merge those that overlap or are adjacent."""

    def merge_or_append(acc: Column, passage: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged = last
        for field in ("end", "end_word"):
            merged = merged.withField(field, F.greatest(last[field], passage[field]))
        with_merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        should_merge = passage["first_word"] <= last["end_word"]
        return F.when(should_merge, with_merged).otherwise(F.array_append(acc, passage))

    return F.aggregate(
        F.sort_array(passages), F.array().cast(_PASSAGES_SCHEMA), merge_or_append
    )


def _merge_scan_hits(
    docs: DataFrame, first_scan: DataFrame, other_scans: Sequence[DataFrame]
) -> DataFrame:
    """Merge the hits of several scans of ``docs``, without shuffling heavily duplicated texts."""
    text_key = F.sha2(sanitized_text(), 256).alias("key")
    hits = (
        reduce(DataFrame.union, other_scans)
        .where(F.size("passages") > 0)
        .groupBy(text_key)
        .agg(
            *(
                F.flatten(F.collect_set(name)).alias(name)
                for name in ("passages", "item_ids")
            )
        )
    )
    extra_hits = materialize(
        hits.select("key", F.struct("passages", "item_ids").alias("more"))
    )
    keyed = first_scan.select(text_key, F.struct("*").alias("found"))
    joined = skew_join_with_heavy_keys(
        keyed, extra_hits, ["key"], "left", heavy_keys(docs.select(text_key), ["key"])
    )

    def union_field(name: str) -> Column:
        return F.array_union(
            f"found.{name}", F.coalesce(f"more.{name}", f"found.{name}")
        )

    row = F.struct("found.*").withField(
        "passages", _merge_passages(union_field("passages"))
    )
    row = row.withField("item_ids", F.sort_array(union_field("item_ids")))
    return joined.select(F.inline(F.array(row)))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each row with its overlap with a benchmark of ``item_id`` and text ``fields``.

    Each field, such as a question or its answer, is split into sliding windows of ``window_words``
    words, or a single window if it is shorter. The added columns are:

    - ``n_words`` and ``n_hit``: the word count, and the number of words in any matched window;
    - ``passages``: the spans of matched words, as end-exclusive code point and word offsets;
    - ``item_ids``: the ids of the items with a matched window, as sorted strings;
    - ``contaminated``: whether there are hits and they cover at least ``min_percent`` of the words.

    Results depend only on the text, so duplicate rows and null ids get no special handling. Null
    and empty texts have no words and are not contaminated, and long texts are scanned in full.
    Input columns with the names above are replaced, and empty input returns no rows. Duplicate
    items count once, items without words match nothing, and an item with a null id produces hits
    but is not listed.

    One automaton holds about ``max_automaton_bytes`` of benchmark text and uses roughly 15 times
    that in worker memory. A larger benchmark is partitioned across several automata. The result is
    the same, at the cost of one scan per automaton and a shuffle to merge the hits.
    """
    items = _extract_benchmark_items(benchmark, fields)
    item_size = (
        F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + _ITEM_BYTES
    )
    n_partitions = (
        items.agg(F.sum(item_size)).first()[0] or 0
    ) // max_automaton_bytes + 1
    partition_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions))
    scanned, *other_scans = (
        _scan_documents(docs, items.where(partition_id == k), window_words)
        for k in range(n_partitions)
    )
    if other_scans:
        scanned = _merge_scan_hits(docs, scanned, other_scans)

    n_hit = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    return scanned.withColumns({"n_hit": n_hit, "contaminated": contaminated})
