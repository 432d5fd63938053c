"""Exact deduplication using an index of cuckoo filters over the digests of live documents.

Texts are equal if they are identical after lowercasing A-Z. Their SHA-256 digests are
hash-partitioned into buckets of bounded size. Each bucket is one row holding a filter, its digests
and their live document counts. A digest that misses the filter is new and needs no lookup.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import settings
from playledger.functions.constants import empty_table
from playledger.llm.corpus import deduplicate_by_id, sanitized_text
from playledger.llm.cuckoo import CuckooFilter
from playledger.llm.tasks import annotate_texts, arrow_schema, make_record_batch
from playledger.llm.words import ascii_lower
from playledger.plans.skew import broadcast_if_small, skew_join, with_group_aggregates
from playledger.sources.scratch import materialize, workspace

BUCKET_DIGESTS = 16_384

_BUCKETS_SCHEMA = (
    "bucket bigint, slots binary, digests array<binary>, counts array<bigint>"
)
_COUNTS_SCHEMA = "digest binary, n bigint"

Counts = Iterable[tuple[bytes, int]]


@dataclass
class _Bucket:
    """In-memory state of one index bucket within a task."""

    number: int
    filter: CuckooFilter
    digests: list[bytes]
    counts: list[int]

    def _store(self, digest: bytes, n: int) -> None:
        self.digests.append(digest)
        self.counts.append(n)
        if not self.filter.add(digest):
            self.filter = self.filter.regrown(self.digests)

    def change(self, changes: Counts) -> list[tuple]:
        """Apply deltas to the digest counts and return the updated bucket row."""
        hits = Counter()
        for digest, n in changes:
            if digest in self.filter:
                hits[digest] += n
            elif n > 0:
                self._store(digest, n)

        existing, self.digests, self.counts = zip(self.digests, self.counts), [], []
        for digest, n in existing:
            if (n := n + hits.pop(digest, 0)) > 0:
                self.digests.append(digest)
                self.counts.append(n)
            else:
                self.filter.remove(digest)
        # Hits that match no stored digest are false positives from fingerprint collisions.
        for digest, n in (+hits).items():
            self._store(digest, n)
        return [(self.number, bytes(self.filter), self.digests, self.counts)]

    def probe(self, queries: Counts) -> list[tuple]:
        """Return the distinct digests that hit the filter."""
        return list({(digest,) for digest, _ in queries if digest in self.filter})


def with_digest(docs: DataFrame) -> DataFrame:
    """Add ``digest``, the SHA-256 of the UTF-8 text with A-Z lowercased."""

    def hash_texts(texts: list[bytes]) -> list[list[bytes]]:
        return [[hashlib.sha256(text.lower()).digest() for text in texts]]

    return annotate_texts(docs, hash_texts, "digest binary")


def _preaggregate_digests(rows: DataFrame) -> DataFrame:
    """Aggregate to ``digest, n`` per Arrow batch to reduce shuffle for heavily duplicated texts."""
    output_schema = arrow_schema(_COUNTS_SCHEMA)

    def count_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            make_record_batch(batch["digest"].value_counts().flatten(), output_schema)
            for batch in batches
        )

    return rows.select("digest").dropna().mapInArrow(count_digests, _COUNTS_SCHEMA)


@dataclass(frozen=True)
class DigestIndex:
    """An index of live document counts by text digest.

    Methods take rows from `with_digest`, preferably materialized because they may be read twice.
    Null digests are ignored by inserts, deletes and lookups. The index is immutable: `insert` and
    `delete` return a new one.
    """

    buckets: DataFrame
    n_buckets: int
    bucket_digests: int

    @classmethod
    def empty(cls, spark: SparkSession, bucket_digests: int = BUCKET_DIGESTS) -> Self:
        """Create an empty index limited to about ``bucket_digests`` digests per bucket."""
        return cls(
            empty_table(spark, _BUCKETS_SCHEMA),
            settings.shuffle_partitions(spark),
            bucket_digests,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by `save`."""
        buckets = spark.read.parquet(path)
        return cls(buckets, **buckets.schema["bucket"].metadata)

    def save(self, path: str) -> None:
        """Write the index as a new Parquet table."""
        metadata = {"n_buckets": self.n_buckets, "bucket_digests": self.bucket_digests}
        self.buckets.withMetadata("bucket", metadata).write.parquet(path)

    def counts(self) -> DataFrame:
        """Return each live ``digest`` with its document count ``n``."""
        return self.buckets.select(
            F.inline(F.arrays_zip("digests", "counts")).alias("digest", "n")
        )

    def insert(self, rows: DataFrame) -> Self:
        """Increment each row's digest count, rehashing into more buckets if they would overflow."""
        changes, index = _preaggregate_digests(rows), self
        n_digests = rows.count() + (
            self.buckets.agg(F.sum(F.size("counts"))).first()[0] or 0
        )
        if n_digests > self.n_buckets * self.bucket_digests:
            n_buckets = 2 * n_digests // self.bucket_digests
            index = type(self)(self.buckets.limit(0), n_buckets, self.bucket_digests)
            changes = changes.union(self.counts())
        return index._changed(changes)

    def delete(self, rows: DataFrame) -> Self:
        """Decrement each row's digest count, removing digests at zero and ignoring unknown ones."""
        return self._changed(_preaggregate_digests(rows).withColumn("n", -F.col("n")))

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Return `counts` for the live digests in ``rows``. Only filter hits enter the join."""
        filters = self.buckets.select("bucket", "slots")
        hits = self._per_bucket(
            filters, _preaggregate_digests(rows), _Bucket.probe, "digest binary"
        )
        return self.counts().join(hits, "digest", "left_semi")

    def _changed(self, changes: DataFrame) -> Self:
        buckets = materialize(
            self._per_bucket(self.buckets, changes, _Bucket.change, _BUCKETS_SCHEMA)
        )
        return type(self)(buckets, self.n_buckets, self.bucket_digests)

    def _per_bucket(
        self,
        buckets: DataFrame,
        counts: DataFrame,
        bucket_func: Callable[[_Bucket, Counts], list[tuple]],
        schema: str,
    ) -> DataFrame:
        """Load each bucket from its stored row, then stream its ``counts`` to ``bucket_func``."""
        output_schema = arrow_schema(schema)

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            all_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            for bucket_id, rows in groupby(all_rows, itemgetter("bucket")):
                first_row = next(rows)
                if first_row["slots"]:
                    existing = first_row.get("digests", []), first_row.get("counts", [])
                    bucket = _Bucket(
                        bucket_id, CuckooFilter(first_row["slots"]), *existing
                    )
                else:
                    bucket = _Bucket(bucket_id, CuckooFilter(), [], [])
                    rows = chain([first_row], rows)
                if result := bucket_func(bucket, map(itemgetter("digest", "n"), rows)):
                    yield make_record_batch(list(zip(*result)), output_schema)

        bucketed_counts = counts.withColumn(
            "bucket", F.pmod(F.xxhash64("digest"), F.lit(self.n_buckets))
        )
        combined = buckets.unionByName(
            bucketed_counts, allowMissingColumns=True
        ).repartition("bucket")
        ordered = combined.sortWithinPartitions("bucket", F.col("slots").isNull())
        return ordered.mapInArrow(process_partition, schema)


def find_exact_duplicates(
    docs: DataFrame, bucket_digests: int = BUCKET_DIGESTS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest`` per document, keeping the largest id.

    All documents are inserted into a `DigestIndex`. Only texts whose digest occurs more than once
    are shuffled, and these are compared in full, so a hash collision cannot create a group.

    Null and empty texts are equal. Rows that share an id count once (see `deduplicate_by_id`). A
    row with a null id cannot be referenced, so it is kept as a singleton group. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    with workspace(docs.sparkSession) as materializer:
        digests = materializer(with_digest(docs).drop("text"))
        digests_with_id = digests.dropna(subset="doc_id")
        index = DigestIndex.empty(docs.sparkSession, bucket_digests).insert(
            digests_with_id
        )
        with_counts = materializer(
            skew_join(digests, index.counts().where(F.col("n") > 1), ["digest"])
        )
        is_candidate = F.col("n").isNotNull() & F.col("doc_id").isNotNull()

        candidates = docs.join(
            broadcast_if_small(with_counts.where(is_candidate).select("doc_id")),
            "doc_id",
        )
        normalized = materializer(
            candidates.select("doc_id", ascii_lower(sanitized_text()).alias("content"))
        )
        groups = with_group_aggregates(
            normalized,
            ["content"],
            "doc_id",
            keep_id=F.max("doc_id"),
            group_size=F.count("*"),
        )
        verified = groups.withColumn("digest", F.unhex(F.sha2("content", 256))).drop(
            "content"
        )
        singleton_cols = {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
        all_docs = verified.unionByName(
            with_counts.where(~is_candidate).drop("n").withColumns(singleton_cols)
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return materialize(
            all_docs.select("doc_id", "keep_id", "group_size", is_kept, "digest")
        )
