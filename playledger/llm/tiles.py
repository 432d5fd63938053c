"""Verify candidate pairs of shingle sets from an `LSHForest`, in tasks of bounded size.

Sets are grouped into *blocks* by their ``anchor``, the smallest id they collided with. A *tile* is
a pair of blocks with a candidate pair between them. A task computes exact Jaccard similarities for
one tile, and returns each set's link count plus just enough links to preserve connectivity.

Pairs of sets in the same ``kin`` group are skipped, because their links are already known.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.forest import LSHForest
from playledger.llm.shingles import count_shared_shingles, shingle_sets
from playledger.llm.tasks import (
    annotate_texts,
    arrow_schema,
    make_record_batch,
    chunk_by_size,
)
from playledger.llm.words import run_starts
from playledger.plans.skew import broadcast_if_small, skew_join, with_group_aggregates
from playledger.sources.scratch import Materializer

# A set with this many shingles counts as two sets toward a block's capacity.
_SHINGLES_PER_PLACE = 512

_CANDIDATE_BLOCKS_SCHEMA = "set_id bigint, block bigint, other_block bigint"
_LINKS_SCHEMA = "set_id bigint, root bigint, n_links bigint"


def _partition_index(n_partitions: Column) -> Column:
    """Return a set's partition in its group. All groups use one hash order, so partitions align."""
    return F.floor(F.pmod(F.xxhash64("set_id"), F.lit(2**32)) / 2**32 * n_partitions)


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables of about ``n_rows``, never splitting a key."""
    pending = []
    for batch in batches:
        table = pa.concat_tables([*pending, pa.table(batch)])
        bounds = np.append(
            np.flatnonzero(run_starts(table[key].to_numpy())), len(table)
        )
        chunks = [
            table[bounds[s.start] : bounds[s.stop]]
            for s in chunk_by_size(np.diff(bounds), n_rows)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _run_ends(is_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_start), len(is_start))[is_start.cumsum()]


def _iter_leaf_pairs(
    visit: np.ndarray, side: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays of the leaf pairs to compare, with one pair per left leaf at a time.

    Leaves must be sorted by ``visit`` and ``side``. Within a visit, side 0 is paired with itself,
    and side -1 with side 1.
    """
    visit_ends = _run_ends(run_starts(visit))
    left = np.flatnonzero(side <= 0)
    side_ends = _run_ends(run_starts(visit) | run_starts(side))
    right = np.where(side[left] == 0, left + 1, side_ends[left])
    while (in_bounds := right < visit_ends[left]).any():
        left, right = left[in_bounds], right[in_bounds]
        yield left, right
        right = right + 1


def _find_candidate_blocks(leaves: pa.Table, forest: LSHForest) -> list[np.ndarray]:
    """Scan outward from each sorted trie leaf to find the blocks that contain its candidates."""
    visit, set_id, kin, block, size, side = (
        leaves[name].to_numpy()
        for name in ("visit", "set_id", "kin", "block", "size", "side")
    )
    signatures = np.frombuffer(b"".join(leaves["signature"].to_pylist()), np.uint8)
    signatures = signatures.reshape(len(leaves), -1)
    min_matches = forest.least_agreement()
    blocks, block_index = np.unique(block, return_inverse=True)
    has_candidate = np.zeros((len(leaves), len(blocks)), bool)
    for a, b in _iter_leaf_pairs(visit, side):
        needs_check = (kin[a] != kin[b]) & ~(
            has_candidate[a, block_index[b]] & has_candidate[b, block_index[a]]
        )
        passes_size_filter = (
            np.minimum(size[a], size[b]) / np.maximum(size[a], size[b])
            >= forest.threshold
        )
        a = a[needs_check & passes_size_filter]
        b = b[needs_check & passes_size_filter]
        is_candidate = (signatures[a] == signatures[b]).sum(
            axis=1, dtype=np.int32
        ) >= min_matches
        a, b = a[is_candidate], b[is_candidate]
        has_candidate[a, block_index[b]] = has_candidate[b, block_index[a]] = True
    leaf_index, other_block_index = np.nonzero(has_candidate)
    return [set_id[leaf_index], block[leaf_index], blocks[other_block_index]]


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.full(len(adjacency), -1)
    for row in range(len(adjacency)):
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare all sets in a tile by exact Jaccard similarity.

    A link is counted only in the tile formed by the blocks of its two endpoints.
    """
    tile = tile.sort_by("set_id")
    set_id, kin, block, other_block, n_copies = (
        tile[name].to_numpy()
        for name in ("set_id", "kin", "block", "other_block", "n_copies")
    )
    sizes = pc.list_value_length(tile["shingles"]).to_numpy()
    n_shared = count_shared_shingles(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes
    )
    adjacency = n_shared / (sizes[:, None] + sizes - n_shared).clip(1) >= threshold
    adjacency &= kin[:, None] != kin
    n_links = np.einsum(
        "ij,j->i", adjacency & (other_block[:, None] == block), n_copies
    )
    result = pa.table(
        {
            "set_id": set_id,
            "root": set_id[_component_roots(adjacency)],
            "n_links": n_links,
        }
    )
    return result.filter(adjacency.any(axis=1))


@dataclass(frozen=True)
class Tiling:
    """Compares the shingle sets of ``docs``; a ``set_id`` is the id of a document with that set.

    Methods take a *members* DataFrame with ``set_id``, ``size``, ``signature``, ``n_copies``,
    ``anchor`` and ``stops``, which lists the set's forest nodes as ``node, n, path`` structs.
    """

    docs: DataFrame
    forest: LSHForest
    shingle_words: int
    block_sets: int
    stored: Materializer

    def with_shingles(self, df: DataFrame) -> DataFrame:
        """Add ``shingles`` for each ``set_id``, recomputed from only the required texts."""
        n_words = self.shingle_words

        def compute_shingles(texts: list[bytes]) -> list[list[np.ndarray]]:
            return [[hashes.view(np.int64) for hashes in shingle_sets(texts, n_words)]]

        required_ids = broadcast_if_small(df.select("set_id"))
        texts = self.docs.withColumnRenamed("doc_id", "set_id").join(
            required_ids, "set_id", "left_semi"
        )
        return (
            annotate_texts(texts, compute_shingles, "shingles array<bigint>")
            .drop("text")
            .join(df, "set_id")
        )

    def in_blocks(self, members: DataFrame, *keys: str) -> DataFrame:
        """Group sets by ``keys`` and assign each to a ``block`` of bounded size in its group."""
        required_blocks = F.sum(F.col("size") + _SHINGLES_PER_PLACE) / (
            self.block_sets * _SHINGLES_PER_PLACE
        )
        grouped = members.withColumn("group", F.xxhash64(*keys))
        with_counts = with_group_aggregates(
            grouped, ["group"], "set_id", n=F.ceil(required_blocks)
        )
        return with_counts.withColumn(
            "block", F.xxhash64("group", _partition_index(F.col("n")))
        ).drop("group", "n")

    def links(
        self,
        members: DataFrame,
        known_groups: DataFrame | None = None,
        reach: int | None = None,
    ) -> DataFrame:
        """Return ``n_links`` and ``root`` per set and tile.

        ``n_links`` counts the linked documents in that tile, and ``root`` is the smallest
        ``set_id`` in the set's connected component there.

        ``known_groups`` maps some ``set_id`` values to ``kin``, the representative set of a group
        whose internal links are already known. Those links are excluded. If ``reach`` is set,
        links between partitions of a large node more than ``reach`` apart may also be omitted.
        """
        forest = self.forest
        block_sets = self.block_sets
        schema = arrow_schema(_CANDIDATE_BLOCKS_SCHEMA)

        def find_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for leaves in _rebatch_by_key(batches, "visit", 4 * block_sets):
                yield make_record_batch(_find_candidate_blocks(leaves, forest), schema)

        def verify(tile: pa.Table) -> pa.Table:
            return _verify_tile(tile, forest.threshold)

        if known_groups is None:
            members = members.withColumn("kin", F.lit(None).cast("long"))
        else:
            members = self.stored(
                members.join(known_groups.toDF("set_id", "kin"), "set_id", "left")
            )
        group_id = F.coalesce("kin", "set_id").alias("kin")
        candidates = (
            self._visits(self._leaves(members, has_kin=known_groups is not None), reach)
            .select(
                "visit",
                "side",
                "path",
                "set_id",
                group_id,
                "block",
                "size",
                "signature",
            )
            .repartition("visit")
            .sortWithinPartitions("visit", "side", "path")
            .mapInArrow(find_candidates, _CANDIDATE_BLOCKS_SCHEMA)
            .distinct()
            .join(members.select("set_id", group_id, "n_copies"), "set_id")
        )
        tile_keys = F.least("block", "other_block"), F.greatest("block", "other_block")
        return (
            self.with_shingles(self.stored(candidates))
            .groupBy(*tile_keys)
            .applyInArrow(verify, _LINKS_SCHEMA)
        )

    def _leaves(self, members: DataFrame, has_kin: bool) -> DataFrame:
        """Explode ``stops`` into one row per entry.

        For large nodes, ``main`` is the most frequent ``kin`` value and ``n_main`` is its count.
        """
        leaves = self.in_blocks(members, "anchor", "kin").select("*", F.inline("stops"))
        if not has_kin:
            return leaves.withColumns({"n_main": F.lit(0), "main": F.col("kin")})
        stops = members.dropna(subset="kin").select("kin", F.inline("stops"))
        group_sizes = (
            stops.where(F.col("n") > self.block_sets).groupBy("node", "kin").count()
        )
        largest = F.max(
            F.struct(F.col("count").alias("n_main"), F.col("kin").alias("main"))
        )
        largest_groups = (
            group_sizes.groupBy("node")
            .agg(largest.alias("largest"))
            .select("node", "largest.*")
        )
        return skew_join(leaves, self.stored(largest_groups), ["node"]).fillna(
            {"n_main": 0}
        )

    def _visits(self, leaves: DataFrame, reach: int | None) -> DataFrame:
        """Partition each node and replicate its leaves for each pair of partitions to compare.

        ``visit`` identifies the pair, and ``side`` indicates which of the two holds the leaf. The
        partitions of a node's largest ``kin`` group come last and are not paired with each other.
        """
        is_main = F.coalesce(F.col("kin") == F.col("main"), F.lit(False))
        n_mixed = F.ceil((F.col("n") - F.col("n_main")) / self.block_sets)
        n_main = F.ceil(F.col("n_main") / self.block_sets)
        own_part = F.col("own_part")
        other_part = F.col("other_part")
        first = F.lit(0)
        last = n_mixed + F.when(is_main, 0).otherwise(n_main) - 1
        if reach is not None:
            first = F.greatest(first, own_part - reach)
            last = F.least(last, own_part + reach)
        partition = F.when(is_main, n_mixed + _partition_index(n_main)).otherwise(
            _partition_index(n_mixed)
        )
        return (
            leaves.withColumn("own_part", partition)
            .where(first <= last)
            .withColumn("other_part", F.explode(F.sequence(first, last)))
            .withColumn(
                "visit",
                F.xxhash64(
                    "node",
                    F.least(own_part, other_part),
                    F.greatest(own_part, other_part),
                ),
            )
            .withColumn("side", F.signum(own_part - other_part).cast("byte"))
        )
