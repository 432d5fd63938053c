"""An LSH forest (Bawa, Condie and Ganesan, 2005) over MinHash signatures, stored as a table.

A signature defines one path in each tree, and a node holds the sets that share a path prefix. Each
set's prefixes are shortened until a pair at the threshold is found with the target recall, and
further as long as the parent node is not oversized. Sets in sparse regions thus get a wide search
at low cost, while sets that share boilerplate generate no more candidates than necessary.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.plans.skew import with_group_aggregates
from playledger.sources.scratch import Materializer

DEPTH = 8

# With fewer than five one-byte labels, unrelated sets in a large corpus would collide by chance.
_UNCROWDED_DEPTH = 5
_PREFILTER_MISS_RATE = 1e-6


@dataclass(frozen=True)
class LSHForest:
    """``n_trees`` prefix trees that find a pair at ``threshold`` with probability >= ``recall``.

    Recall is higher for more similar pairs. A node with more than ``crowd`` sets is oversized.
    """

    threshold: float = 0.8
    recall: float = 0.999
    n_trees: int = 32
    crowd: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.recall_at(1) < self.recall:
            raise ValueError("these trees cannot reach that recall at that threshold")

    @property
    def n_labels(self) -> int:
        """The signature length in bytes."""
        return self.n_trees * DEPTH

    def recall_at(self, depth: int) -> float:
        """Return the recall at the threshold for this prefix length, net of prefilter misses."""
        return 1 - (1 - self.threshold**depth) ** self.n_trees - _PREFILTER_MISS_RATE

    def required_depth(self) -> int:
        """Return the maximum prefix length that meets the target recall."""
        return next(
            depth
            for depth in range(DEPTH, 0, -1)
            if self.recall_at(depth) >= self.recall
        )

    def least_agreement(self) -> int:
        """Return the prefilter's minimum label matches, met by almost all pairs at the threshold."""
        n, p = self.n_labels, self.threshold
        if p == 1:
            return n
        log_combs = (
            lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) for k in range(n + 1)
        )
        pmf = (
            exp(log_comb + k * log(p) + (n - k) * log(1 - p))
            for k, log_comb in enumerate(log_combs)
        )
        return next(
            k for k, cdf in enumerate(accumulate(pmf)) if cdf > _PREFILTER_MISS_RATE
        )

    def settle(self, sets: DataFrame, materializer: Materializer) -> DataFrame:
        """Assign each ``set_id, signature`` to its final node in each tree, omitting singletons.

        Returns ``set_id, path``, the ``node``, its set count ``n`` and minimum set id ``least``.
        """
        paths = (
            F.substring("signature", tree * DEPTH + 1, DEPTH)
            for tree in range(self.n_trees)
        )
        leaves = sets.select(
            "set_id", F.posexplode(F.array(*paths)).alias("tree", "path")
        )
        max_depth = self.required_depth()
        min_depth = min(max_depth, _UNCROWDED_DEPTH)

        # Most sets are singletons at the shortest prefix, and therefore at every longer one.
        nodes = materializer(_shared_nodes(leaves, F.lit(min_depth)))
        if min_depth == max_depth:
            return nodes
        oversized = nodes.where(F.col("n") > self.crowd).select(*leaves.columns)
        deeper_nodes = _shared_nodes(
            oversized, F.explode(F.sequence(F.lit(min_depth + 1), F.lit(max_depth)))
        )
        is_eligible = (F.col("n") <= self.crowd) | (F.col("depth") == max_depth)
        shallowest = (
            F.min_by(name, "depth").alias(name) for name in ("node", "n", "least")
        )
        return (
            nodes.unionByName(deeper_nodes)
            .where(is_eligible)
            .groupBy(*leaves.columns)
            .agg(*shallowest)
        )


def _shared_nodes(leaves: DataFrame, depth: Column) -> DataFrame:
    prefix = F.substring("path", 1, F.col("depth"))
    assignments = leaves.withColumn("depth", depth).withColumn(
        "node", F.xxhash64("tree", prefix)
    )
    is_shared = F.col("n") > 1
    return with_group_aggregates(
        assignments,
        ["node"],
        "set_id",
        is_shared,
        n=F.count("*"),
        least=F.min("set_id"),
    )
