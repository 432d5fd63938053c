"""Audit of vocabulary divergence between sources of the same language.

A *term* is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
vocabulary is the ``V`` terms that meet a minimum document frequency. In a source, or a whole
language, with ``N`` occurrences of these terms, a term that occurs ``n`` times has the smoothed
*share* ``1 + floor(10**9 * (n + 1) / (N + V))``. The divergence of share ``p`` from share ``q`` is
``floor((p - q)**2 / q)``. All arithmetic uses integers.

Texts are read once and never shuffled. All later steps use per-term counts, so a source of any
size is distributed across all tasks. Counts are sparse: a term absent from a source has no row.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.corpus import sanitized_text
from playledger.llm.pointer_sort import count_terms_by_group
from playledger.llm.tasks import arrow_schema, limit_arrow_batch_size, chunk_by_size
from playledger.operators.ranking import top_per_group
from playledger.operators.records import lookup_default
from playledger.sources.scratch import materialize

_FIXED_POINT_SCALE = 10**9
_SHARD_BYTES = 2 * 2**20
_SORTED_BYTES = 32 * 2**20

_GROUP_KEY = ["lang", "source"]
_COUNTS_SCHEMA = (
    "lang string, source string, term string, n_uses bigint, n_documents bigint"
)


def _group_key_columns() -> list[Column]:
    return [
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in _GROUP_KEY
    ]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= _SORTED_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _shards(rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield shards and their group ids, sorted by group to minimize groups and counts per shard."""
    rows = rows.combine_chunks()
    lang_ids, source_ids = (
        rows[name].combine_chunks().dictionary_encode().indices for name in _GROUP_KEY
    )
    group_ids = lang_ids.to_numpy().astype(np.int64) * len(rows) + source_ids.to_numpy()
    sort_order = np.argsort(group_ids)
    for chunk in chunk_by_size(
        pc.binary_length(rows["text"]).to_numpy()[sort_order], _SHARD_BYTES
    ):
        yield rows.take(sort_order[chunk]), group_ids[sort_order[chunk]]


def count_terms(docs: DataFrame) -> DataFrame:
    """Return ``lang, source, term, n_uses, n_documents`` for every term in each source.

    A null text, language or source is treated as empty, and every row counts as a document.
    """
    limit_arrow_batch_size(docs.sparkSession)
    output_schema = arrow_schema(_COUNTS_SCHEMA)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, group_ids in chain.from_iterable(
            map(_shards, _coalesce_batches(batches))
        ):
            terms, term_group_ids, *counts = count_terms_by_group(
                shard["text"].combine_chunks(), group_ids
            )
            group_keys = shard.select(_GROUP_KEY).take(
                np.searchsorted(group_ids, term_group_ids)
            )
            table = pa.table([*group_keys.columns, terms, *counts], output_schema.names)
            yield from table.cast(output_schema).to_batches()

    partial_counts = docs.select(
        *_group_key_columns(), sanitized_text().alias("text")
    ).mapInArrow(count_partition, _COUNTS_SCHEMA)
    sums = (F.sum(name).alias(name) for name in ("n_uses", "n_documents"))
    return (
        partial_counts.repartition("lang", "term")
        .groupBy(*_GROUP_KEY, "term")
        .agg(*sums)
    )


def _term_share(n_uses: Column, size_col: str) -> Column:
    """Compute a term's share, given ``N + V`` in ``size_col``. Uses decimals beyond 64 bits."""

    def scaled_ratio(n: Column) -> Column:
        return F.call_function(
            "div", (n + 1) * _FIXED_POINT_SCALE, F.greatest(size_col, F.lit(1))
        )

    fits_in_long = n_uses + 1 < 2**63 // _FIXED_POINT_SCALE
    return 1 + F.when(fits_in_long, scaled_ratio(n_uses)).otherwise(
        scaled_ratio(n_uses.cast("decimal(19,0)"))
    )


def _divergence(p: str, q: str) -> Column:
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), q)


def _pairwise_divergences(shares: DataFrame, source_stats: DataFrame) -> DataFrame:
    """Return ``lang, source, item, value``: each source pair's divergence over the vocabulary.

    The baseline assumes that neither source uses any term. It is corrected for each source's
    terms, which can be grouped by share, and again for the terms common to both. Only that last
    step needs a row per term, and it is pre-aggregated before the shuffle.
    """
    unused_shares = source_stats.select(*_GROUP_KEY, "p_unused")
    term_shares = shares.select(*_GROUP_KEY, "p_unused", "p", "term")
    share_counts = term_shares.groupBy(*_GROUP_KEY, "p_unused", "p").agg(
        F.count("*").alias("n_terms")
    )
    neither = _divergence("p_unused", "q_unused")
    both = _divergence("p", "q")
    left_only = _divergence("p", "q_unused")
    right_only = _divergence("p_unused", "q")

    def sum_by_pair(
        left: DataFrame, right: DataFrame, value: Column, *join_keys: str
    ) -> DataFrame:
        right = right.withColumnsRenamed(
            {"source": "item", "p": "q", "p_unused": "q_unused"}
        )
        pairs = left.join(right, ["lang", *join_keys]).where(
            F.col("source") != F.col("item")
        )
        return pairs.groupBy(*_GROUP_KEY, "item").agg(F.sum(value).alias("value"))

    n_terms = F.col("n_terms")
    corrections = (
        sum_by_pair(source_stats, unused_shares, neither * n_terms)
        .union(
            sum_by_pair(share_counts, unused_shares, (left_only - neither) * n_terms)
        )
        .union(
            sum_by_pair(unused_shares, share_counts, (right_only - neither) * n_terms)
        )
        .union(
            sum_by_pair(
                term_shares,
                term_shares.hint("merge"),
                both - left_only - right_only + neither,
                "term",
            )
        )
    )
    return corrections.groupBy(*_GROUP_KEY, "item").agg(F.sum("value").alias("value"))


def _filter_term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return vocabulary term counts with totals ``n_in_lang``; ``leads`` flags one row per term."""
    term_window = Window.partitionBy("lang", "term")
    term_stats = {
        "n_documents": F.sum("n_documents").over(term_window),
        "n_in_lang": F.sum("n_uses").over(term_window),
        "leads": F.col("source") == F.min("source").over(term_window),
    }
    counts = count_terms(docs).withColumns(term_stats)
    return counts.where(F.col("n_documents") >= min_documents).drop("n_documents")


def _compute_source_stats(docs: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return, per source, ``V``, the source and language ``N + V``, and an unused term's share."""
    rows = term_counts.unionByName(
        docs.select(*_group_key_columns()), allowMissingColumns=True
    )
    sums = F.coalesce(F.sum("n_uses"), F.lit(0)).alias("n_uses"), F.count_if(
        "leads"
    ).alias("n_led")
    n_terms, n_in_lang = (
        F.sum(name).over(Window.partitionBy("lang")) for name in ("n_led", "n_uses")
    )
    source_size = F.col("n_uses") + n_terms
    lang_size = n_in_lang + n_terms
    size_cols = {"n_terms": n_terms, "size": source_size, "lang_size": lang_size}
    stats = (
        rows.groupBy(*_GROUP_KEY)
        .agg(*sums)
        .withColumns(size_cols)
        .select(*_GROUP_KEY, *size_cols)
    )
    return stats.withColumn("p_unused", _term_share(F.lit(0).cast("long"), "size"))


def audit_sources(
    docs: DataFrame, min_documents: int = 3, n_top_terms: int = 200
) -> DataFrame:
    """Return ``lang, source, part, item, value, rank`` for documents with ``lang`` and ``source``.

    Where ``part`` is ``pair``, the items are all other sources of the language, and the value is
    the divergence from each. Where it is ``term``, the items are the source's ``n_top_terms`` most
    overrepresented terms, and the value is their divergence from the language. Rows are ranked by
    descending value, then by item in byte order.

    A null text, language or source is treated as empty, and rows are not deduplicated. A source
    with no vocabulary terms still gets pair rows, whose value is 0 if the vocabulary is empty.
    """
    term_counts = materialize(_filter_term_counts(docs, min_documents))
    source_stats = materialize(_compute_source_stats(docs, term_counts))
    shares = lookup_default(term_counts, source_stats, _GROUP_KEY, defaults={})
    shares = shares.withColumn("p", _term_share(F.col("n_uses"), "size"))

    overrepresented = shares.withColumn(
        "q", _term_share(F.col("n_in_lang"), "lang_size")
    ).where("p > q")
    terms = overrepresented.select(
        *_GROUP_KEY, F.lit("term"), "term", _divergence("p", "q")
    )
    pairs = _pairwise_divergences(shares, source_stats).select(
        *_GROUP_KEY, F.lit("pair"), "item", "value"
    )
    pairs, terms = (
        df.toDF(*_GROUP_KEY, "part", "item", "value") for df in (pairs, terms)
    )
    order_by = [F.desc("value"), "item"]
    rank = F.row_number().over(Window.partitionBy(*_GROUP_KEY).orderBy(*order_by))
    return pairs.withColumn("rank", rank).union(
        top_per_group(terms, _GROUP_KEY, order_by, n_top_terms)
    )
