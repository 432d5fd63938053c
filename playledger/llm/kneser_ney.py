"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

    P(c | h) = own(hc) + backoff(h) * P(c | h without its first character)

An n-gram hash concatenates a short hash of each character, with the last in the lowest bits. A bit
mask therefore gives the hash of a suffix and a shift gives the context's, in both NumPy and Spark.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from playledger.llm.corpus import sanitized_text
from playledger.llm.sharded_tables import ShardedTable, caching_reader, write_shard
from playledger.llm.tasks import (
    arrow_schema,
    make_record_batch,
    blocks,
    limit_arrow_batch_size,
)
from playledger.llm.words import normalize_word_spacing
from playledger.sources import filesystem
from playledger.sources.scratch import materialize, scratch_folder, staged

SHARD_GRAMS = 500_000

# No character hashes to 0, so n-grams of different lengths never collide. 1 is the start padding.
_START, _FIRST_SYMBOL = 1, 2
_DISCOUNT_RANGE = 0.25, 0.95

_COUNTS_SCHEMA = "lang string, held_back boolean, gram bigint, n bigint"
_SHARD_TYPE = "struct<first:bigint,n_entries:bigint,uri:string>"
_SHARDS_SCHEMA = f"lang string, own {_SHARD_TYPE}, backoff {_SHARD_TYPE}"

# One language's discounted probabilities (``own``) by n-gram, and its backoff weights by context.
Tables = tuple[ShardedTable, ShardedTable]


@dataclass(frozen=True)
class CharNGrams:
    """Counting, estimation and scoring for n-grams of up to ``order`` characters."""

    order: int

    def __post_init__(self) -> None:
        if not 1 <= self.order <= 7:
            raise ValueError("a gram has between one and seven characters")

    @property
    def bits(self) -> int:
        """The bit width of a character hash."""
        return min(63 // self.order, 16)

    @property
    def n_symbols(self) -> int:
        """The number of possible character hashes."""
        return 2**self.bits - _FIRST_SYMBOL

    def _mask(self, length: int) -> int:
        return 2 ** (self.bits * length) - 1

    def hashes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hash ending at each normalized character, and the count per text."""
        padding = "\0" * (self.order - 1)
        normalized = [normalize_word_spacing(text).decode().lower() for text in texts]
        code_points = np.frombuffer(
            padding.join(["", *normalized]).encode("utf-32-le"), np.uint32
        )
        symbols = np.where(
            code_points > 0, code_points % self.n_symbols + _FIRST_SYMBOL, _START
        )
        grams = np.zeros(len(code_points) - len(padding), np.int64)
        for offset in range(self.order):
            grams <<= self.bits
            grams |= symbols[offset : offset + len(grams)]
        return grams[code_points[len(padding) :] > 0], np.array(
            [len(text) for text in normalized]
        )

    def count(self, docs: DataFrame) -> DataFrame:
        """Return the count ``n`` of each highest-order ``gram``, grouped by ``lang, held_back``."""
        limit_arrow_batch_size(docs.sparkSession)
        output_schema = arrow_schema(_COUNTS_SCHEMA)

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = pa.table(batch).append_column(
                    "row", pa.array(np.arange(len(batch)))
                )
                groups = rows.group_by(["lang", "held_back"], False).aggregate(
                    [("row", "list")]
                )
                for group in groups.to_pylist():
                    for texts in blocks(batch["text"].take(group["row_list"])):
                        grams, counts = pc.value_counts(self.hashes(texts)[0]).flatten()
                        keys = (
                            pa.repeat(group[key], len(counts))
                            for key in ("lang", "held_back")
                        )
                        yield make_record_batch([*keys, grams, counts], output_schema)

        texts = docs.select("lang", "held_back", sanitized_text().alias("text"))
        partial_counts = texts.mapInArrow(count_partition, _COUNTS_SCHEMA)
        return partial_counts.groupBy("lang", "held_back", "gram").agg(
            F.sum("n").alias("n")
        )

    def _all_lengths(self, counts: DataFrame) -> DataFrame:
        """Return n-grams of every ``length`` with ``n``, Kneser-Ney ``mass`` and context ``total``.

        A lower-order n-gram's mass is its continuation count (distinct preceding characters).
        """

        def suffix(length: int) -> Column:
            return F.col("gram").bitwiseAND(self._mask(min(length, self.order)))

        suffixes = (
            F.struct(F.lit(k), suffix(k), suffix(k + 1))
            for k in range(1, self.order + 1)
        )
        exploded_suffixes = F.inline(F.array(*suffixes)).alias(
            "length", "gram", "longer"
        )
        is_highest_order = F.col("length") == self.order
        mass = F.when(is_highest_order, F.sum("n")).otherwise(
            F.count_distinct("longer")
        )
        context_window = Window.partitionBy("lang", F.shiftright("gram", self.bits))
        return (
            counts.select("lang", "n", exploded_suffixes)
            .groupBy("lang", "length", "gram")
            .agg(F.sum("n").alias("n"), mass.alias("mass"))
            .withColumn("total", F.sum("mass").over(context_window))
        )

    def estimate(self, counts: DataFrame, max_grams: int | None = None) -> DataFrame:
        """Estimate discounted probabilities as ``lang, gram, own``, capped at ``max_grams`` if set.

        The cap prunes the n-grams that are rarest within their language. Their probability mass
        moves to the context's backoff weight, so every distribution still sums to one.
        """
        with staged(self._all_lengths(counts)) as grams:
            n_once, n_twice = (F.count_if(F.col("mass") == n) for n in (1, 2))
            low, high = map(F.lit, _DISCOUNT_RANGE)
            discount = F.least(
                F.greatest(F.try_divide(n_once, n_once + 2 * n_twice), low), high
            )
            length_stats = grams.groupBy("lang", "length").agg(
                discount.alias("discount"), F.sum("n").alias("n_all")
            )
            estimates = grams.join(length_stats, ["lang", "length"]).select(
                "lang",
                "gram",
                ((F.col("mass") - F.col("discount")) / F.col("total")).alias("own"),
                F.ceil(4 * F.log2(F.col("n_all") / F.col("n"))).alias("rarity"),
            )
            if max_grams is not None and grams.count() > max_grams:
                running_count = F.sum("count").over(Window.orderBy("rarity"))
                histogram = (
                    estimates.groupBy("rarity")
                    .count()
                    .withColumn("n_kept", running_count)
                )
                rarity_cutoff = (
                    histogram.where(F.col("n_kept") > max_grams)
                    .agg(F.min("rarity"))
                    .first()[0]
                )
                estimates = estimates.where(F.col("rarity") < rarity_cutoff)
            return materialize(estimates.drop("rarity"))

    def share(self, estimates: DataFrame) -> list[Row]:
        """Write the estimates from tasks to shared storage, in shards of about `SHARD_GRAMS` rows.

        Shards are range-partitioned by context, so each can compute its backoff weights locally.
        Only shard metadata is collected to the driver.
        """
        spark = estimates.sparkSession
        output_schema = arrow_schema(_SHARDS_SCHEMA)
        uri = filesystem.create_folder_uri(spark, scratch_folder(spark, "grams"))

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (batches := list(batches)):
                return
            shard = pa.Table.from_batches(batches)
            for lang in shard["lang"].unique().to_pylist():
                rows = shard.filter(pc.equal(shard["lang"], lang)).sort_by("gram")
                grams = rows["gram"].to_numpy()
                discounted_probs = rows["own"].to_numpy()
                contexts, context_idx = np.unique(
                    grams >> self.bits, return_inverse=True
                )
                backoff = 1 - np.bincount(context_idx, discounted_probs)
                metadata = (
                    lang,
                    write_shard(uri, grams, discounted_probs),
                    write_shard(uri, contexts, backoff),
                )
                yield make_record_batch([[value] for value in metadata], output_schema)

        n_shards = estimates.count() // SHARD_GRAMS + 1
        partitioned = estimates.repartitionByRange(
            n_shards, "lang", F.shiftright("gram", self.bits)
        )
        return sorted(partitioned.mapInArrow(write_partition, _SHARDS_SCHEMA).collect())

    def tables(self, shards: list[Row], languages: Iterable[str]) -> list[Tables]:
        """Build each language's tables from the output of `share`, under a shared memory budget."""
        reader = caching_reader(
            [shard for _, *shard_pair in shards for shard in shard_pair]
        )

        def build_table(lang: str, name: str) -> ShardedTable:
            return ShardedTable(
                [row[name] for row in shards if row.lang == lang], reader
            )

        return [
            (build_table(lang, "own"), build_table(lang, "backoff"))
            for lang in languages
        ]

    def probabilities(
        self, discounted_probs: ShardedTable, backoff: ShardedTable, grams: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(grams), 1 / self.n_symbols)
        for length in range(1, self.order + 1):
            suffixes = grams & self._mask(length)
            probs = (
                discounted_probs.get(suffixes, 0.0)
                + backoff.get(suffixes >> self.bits, 1.0) * probs
            )
        return probs

    def cross_entropies(
        self, models: list[Tables], texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text and model, and each text's scored length."""
        grams, lengths = self.hashes(texts)
        encoded = pa.array(grams).dictionary_encode()
        unique_grams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        total_bits = np.empty((len(texts), len(models)))
        for model_idx, model in enumerate(models):
            neg_log_probs = -np.log2(self.probabilities(*model, unique_grams))
            total_bits[:, model_idx] = np.add.reduceat(
                neg_log_probs[indices], lengths.cumsum() - lengths
            )
        return total_bits / lengths[:, None], lengths
