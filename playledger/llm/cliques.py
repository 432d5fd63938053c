"""Near-duplicate clique detection without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so all sets within half the distance threshold
of a common centre are linked to each other. Verifying this takes one exact comparison per set. Any
centre yields valid links; building it from the group's majority shingles yields many of them.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.plans.skew import skew_join, with_group_aggregates
from playledger.sources.scratch import Materializer

_CENTRES_SCHEMA = "anchor bigint, centre array<bigint>"
_CLOSE_SETS_SCHEMA = "set_id bigint, anchor bigint, n_copies bigint"


def _compute_centre(block: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        pc.list_flatten(block["shingles"]).to_numpy(), return_counts=True
    )
    centre = pa.array([shingles[2 * counts > len(block)]], pa.list_(pa.int64()))
    return pa.table({"anchor": block["anchor"][:1], "centre": centre})


def _jaccard_similarities(sets: pa.ChunkedArray, centre: pa.Array) -> np.ndarray:
    sizes = pc.list_value_length(sets).to_numpy()
    in_centre = pc.is_in(pc.list_flatten(sets), centre).to_numpy()
    intersection_sizes = np.add.reduceat(
        in_centre, sizes.cumsum() - sizes, dtype=np.int64
    )
    return intersection_sizes / (sizes + len(centre) - intersection_sizes)


def clique_links(
    sets: DataFrame, threshold: float, materializer: Materializer
) -> DataFrame:
    """Return ``set_id, root, n_links`` for the sets close to the centre of their ``anchor`` group.

    ``sets`` must also have ``shingles``, ``n_copies`` and ``block`` columns. Each group's centre
    is computed from one of its blocks. ``root`` is the minimum set ID in the clique, and
    ``n_links`` is the number of documents in the clique's other sets.
    """

    def filter_close_sets(block: pa.Table, centres: pa.Table) -> pa.Table:
        similarities = _jaccard_similarities(
            block["shingles"], centres["centre"][0].values
        )
        is_close = similarities > (1 + threshold) / 2
        return block.select(["set_id", "anchor", "n_copies"]).filter(is_close)

    blocks = sets.select("anchor", "block").distinct()
    first_blocks = blocks.groupBy("anchor").agg(F.min("block").alias("block"))
    samples = sets.join(first_blocks, "block", "left_semi").select("anchor", "shingles")
    centres = samples.groupBy("anchor").applyInArrow(_compute_centre, _CENTRES_SCHEMA)
    block_centres = materializer(skew_join(blocks, materializer(centres), ["anchor"]))
    cogrouped = sets.groupBy("block").cogroup(block_centres.groupBy("block"))
    close_sets = materializer(
        cogrouped.applyInArrow(filter_close_sets, _CLOSE_SETS_SCHEMA)
    )
    cliques = with_group_aggregates(
        close_sets, ["anchor"], "set_id", root=F.min("set_id"), n=F.sum("n_copies")
    )
    return cliques.select(
        "set_id", "root", (F.col("n") - F.col("n_copies")).alias("n_links")
    )
