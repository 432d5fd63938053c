"""Probabilistic sketches for columns too large to count or compare exactly."""

from dataclasses import dataclass, replace
from functools import reduce
from math import ceil
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions import bits
from playledger.plans.skew import skew_join
from playledger.sources.scratch import materialize
from playledger.sources.store import Version

_WORDS = ("word_0", "word_1", "word_2", "word_3")
_BITS_SET_PER_WORD = 2
_VALUES_PER_BLOCK = 10

_N_SKETCHES = 256


def frequent_values(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values making up at least ``min_share`` of the non-null rows, with their ``count``.

    Rows are distributed over a fixed number of fixed-size frequent-items sketches. A frequent
    value reaches ``min_share`` in at least one sketch, and the sketch error is under a quarter of
    that share, so there are no false negatives. Only the resulting bounded set of candidates is
    then counted exactly.
    """
    values = rows.where(F.col(column).isNotNull()).select(
        column, F.xxhash64(column).alias("item")
    )
    top_k = ceil(2 / min_share)
    n_tracked = ceil(16 / min_share)
    sketches = values.groupBy(F.spark_partition_id() % _N_SKETCHES).agg(
        F.expr(f"approx_top_k(item, {top_k}, {n_tracked})").alias("top"),
        F.count("*").alias("n_rows"),
    )
    sketches = materialize(sketches.select("top", "n_rows"))
    top_items = sketches.select(F.inline("top"), "n_rows")
    candidates = top_items.where(
        F.col("count") / F.col("n_rows") >= min_share / 2
    ).select("item")
    counts = (
        values.join(F.broadcast(candidates), "item", "left_semi")
        .groupBy(column)
        .count()
    )
    return counts.where(
        F.col("count") / sketches.agg(F.sum("n_rows")).scalar() >= min_share
    )


@dataclass(frozen=True)
class BloomTable:
    """A blocked Bloom filter stored as a table, so its size is not limited by one machine.

    Each value sets eight bits in one 256-bit block. At ten values per block, the false positive
    rate is about 1 in 10,000. There are no false negatives.
    """

    blocks: DataFrame
    n_blocks: int

    @staticmethod
    def _signature(column: str, n_blocks: int) -> dict[str, Column]:
        bit_hash = F.xxhash64(F.lit("bits"), column)
        signature = {
            "block": F.pmod(F.xxhash64(F.lit("block"), column), F.lit(n_blocks))
        }
        for index, word in enumerate(_WORDS):
            hash_indices = range(
                index * _BITS_SET_PER_WORD, (index + 1) * _BITS_SET_PER_WORD
            )
            masks = (
                bits.single_bit_mask(F.shiftright(bit_hash, 6 * i).bitwiseAND(63))
                for i in hash_indices
            )
            signature[f"_{word}"] = reduce(lambda a, b: a.bitwiseOR(b), masks)
        return signature

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> Self:
        """Build a filter from a column's values, sized by their approximate distinct count."""
        n_blocks = (
            rows.agg(F.approx_count_distinct(column)).first()[0] // _VALUES_PER_BLOCK
            + 1
        )
        hashed = rows.withColumns(cls._signature(column, n_blocks))
        words = (F.bit_or(f"_{word}").alias(word) for word in _WORDS)
        return cls(hashed.groupBy("block").agg(*words), n_blocks)

    def screen(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Replace ``column`` with the flag ``name``, true if the value may be in the filter."""
        hashed = rows.withColumns(self._signature(column, self.n_blocks)).drop(column)
        missing_bits = (bits.without(F.col(f"_{word}"), F.col(word)) for word in _WORDS)
        might_contain = reduce(and_, (mask.eqNullSafe(0) for mask in missing_bits))
        joined = skew_join(hashed, self.blocks, ["block"])
        return joined.select(*rows.drop(column).columns, might_contain.alias(name))

    def write(self, version: Version, table: str) -> Self:
        """Write the filter to a version being published and return the persisted filter."""
        with_size = self.blocks.withColumn(
            "n_blocks", F.lit(self.n_blocks).cast("long")
        )
        return replace(self, blocks=version.write(table, with_size).drop("n_blocks"))

    @classmethod
    def read(cls, version: Version, table: str) -> Self:
        """Load a filter saved by `write`."""
        stored = version.read(table)
        size_row = stored.select("n_blocks").first()
        return cls(stored.drop("n_blocks"), size_row.n_blocks if size_row else 1)
