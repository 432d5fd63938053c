"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Documents with identical shingles are collapsed into a single *set*.
2. Sets assigned to the same `LSHForest` node are candidates if their signatures are similar enough.
3. In nodes too large for one task, sets close to a common centre are linked as a clique. Pairs of
   sets with too much unique text, such as pages built from one template, are pruned.
4. A `Tiling` compares the remaining candidates exactly, in tasks of bounded size.
5. Each connected component of sets forms a duplicate class.

No step materializes pairs. When only classes are needed, already connected sets are not compared.
"""

from collections.abc import Callable

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.cliques import clique_links
from playledger.llm.corpus import deduplicate_by_id
from playledger.llm.forest import LSHForest
from playledger.llm.shingles import shingle_sets, minhash_signatures
from playledger.llm.tasks import annotate_texts
from playledger.llm.tiles import Tiling
from playledger.operators.graph import connected_components
from playledger.plans.skew import broadcast_if_small, skew_join, with_group_aggregates
from playledger.sources.scratch import Materializer, materialize, workspace

SHINGLE_WORDS = 5
BLOCK_SETS = 1024

# Neighbourhood size: one partition of a large node plus the two adjacent ones.
_NEARBY_PARTS = 3


def _compute_sketches(docs: DataFrame, forest: LSHForest, n_words: int) -> DataFrame:
    def sketch_texts(texts: list[bytes]) -> list[list]:
        sets = shingle_sets(texts, n_words)
        signatures = [
            row.tobytes() for row in minhash_signatures(sets, forest.n_labels)
        ]
        return [
            list(map(xxhash.xxh3_128_digest, sets)),
            list(map(len, sets)),
            signatures,
        ]

    return annotate_texts(
        docs, sketch_texts, "digest binary, size int, signature binary"
    ).drop("text")


def _get_candidate_sets(node_assignments: DataFrame, sets: DataFrame) -> DataFrame:
    """Return sets that share a node, with their nodes (``stops``) and min id there (``anchor``)."""
    candidates = node_assignments.groupBy("set_id").agg(
        F.min("least").alias("anchor"),
        F.collect_list(F.struct("node", "n", "path")).alias("stops"),
    )
    return candidates.join(sets.drop("digest"), "set_id")


def _filter_to_large_nodes(tiling: Tiling, members: DataFrame) -> DataFrame:
    """Filter ``stops`` to nodes larger than one block, dropping members that have none."""
    large_nodes = F.filter("stops", lambda node: node["n"] > tiling.block_sets)
    return members.withColumn("stops", large_nodes).where(F.size("stops") > 0)


def _find_cliques_and_dissimilar_sets(
    tiling: Tiling, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    stage = tiling.stored
    threshold = tiling.forest.threshold
    sets = stage(tiling.in_blocks(members.drop("stops", "signature"), "anchor"))
    sets = stage(tiling.with_shingles(sets))
    return stage(clique_links(sets, threshold, stage)), stage(
        _find_dissimilar_sets(sets, threshold)
    )


def _find_dissimilar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ``set_id`` of sets that cannot link to each other, using an exact prefix filter.

    In a linked pair, the smaller set shares at least ``2t / (1 + t)`` of its shingles with the
    other. A returned set cannot be the smaller one, because too many of its shingles appear nowhere
    else in ``sets``.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    min_aggs = (F.min(name).alias(name) for name in ("set_id", "size"))
    shingle_stats = postings.groupBy("shingle").agg(
        *min_aggs, F.count("*").alias("n_owners")
    )
    unique_counts = (
        shingle_stats.where(F.col("n_owners") == 1).groupBy("set_id", "size").count()
    )
    max_overlap = F.col("size") - F.col("count")
    return unique_counts.where(
        max_overlap / (2 * F.col("size") - max_overlap) < threshold
    ).select("set_id")


def _with_dissimilar_group(groups: DataFrame, dissimilar_sets: DataFrame) -> DataFrame:
    """Return each ``set_id`` and its group, adding one group for all ungrouped dissimilar sets."""
    ungrouped = dissimilar_sets.join(groups, "set_id", "left_anti")
    return groups.union(
        ungrouped.withColumn("kin", F.lit(ungrouped.agg(F.min("set_id")).first()[0]))
    )


def _assign_class_ids(links: DataFrame, stage: Materializer) -> DataFrame:
    """Return ``set_id, class_id`` for every linked set, using the minimum id in each class."""
    min_roots = stage(links.groupBy("set_id").agg(F.min("root").alias("node")))
    # Only sets with different roots in different tiles require components to be merged.
    root_edges = links.join(min_roots, "set_id").where(F.col("root") != F.col("node"))
    root_edges = stage(root_edges.select("root", "node").distinct().toDF("a", "b"))
    if root_edges.isEmpty():
        return min_roots.withColumnRenamed("node", "class_id")
    components = stage(connected_components(root_edges))
    root_classes = with_group_aggregates(
        components, ["component"], "node", class_id=F.min("node")
    )
    joined = skew_join(min_roots, root_classes, ["node"])
    return joined.select("set_id", F.coalesce("class_id", "node").alias("class_id"))


def _find_all_links(tiling: Tiling, members: DataFrame) -> DataFrame:
    """Return ``set_id, root, n_links``, counting every link once per endpoint."""
    large_node_sets = _filter_to_large_nodes(tiling, members)
    if large_node_sets.isEmpty():
        return tiling.links(members)
    cliques, dissimilar_sets = _find_cliques_and_dissimilar_sets(
        tiling, large_node_sets
    )
    groups = _with_dissimilar_group(cliques.select("set_id", "root"), dissimilar_sets)
    return cliques.union(tiling.links(members, groups))


def _max_sets_outside_largest_group(
    large_node_sets: DataFrame, groups: DataFrame
) -> int:
    """Return the maximum number of sets that any node has outside its largest group."""
    assignments = large_node_sets.join(
        groups.toDF("set_id", "kin"), "set_id", "left"
    ).select("kin", F.inline("stops"))
    sizes = assignments.groupBy("node", "n", "kin").agg(F.count("kin").alias("n_kin"))
    remaining = sizes.groupBy("node").agg(
        F.min(F.col("n") - F.col("n_kin")).alias("n_others")
    )
    return remaining.agg(F.max("n_others")).first()[0]


def _find_connecting_links(tiling: Tiling, members: DataFrame) -> DataFrame:
    """Return enough links to produce the same classes as `_find_all_links`.

    The first pass compares each partition of a large node only with its neighbours, which connects
    most of a near-duplicate group. The second compares all partitions, skipping pairs already in
    the same class. If no node has more partitions to compare than one neighbourhood, two passes
    save nothing, so everything is compared in a single pass.
    """
    large_node_sets = _filter_to_large_nodes(tiling, members)
    stage = tiling.stored
    if large_node_sets.isEmpty():
        return tiling.links(members)
    cliques, dissimilar_sets = _find_cliques_and_dissimilar_sets(
        tiling, large_node_sets
    )
    groups = _with_dissimilar_group(cliques.select("set_id", "root"), dissimilar_sets)
    if (
        _max_sets_outside_largest_group(large_node_sets, groups)
        <= _NEARBY_PARTS * tiling.block_sets
    ):
        return cliques.union(tiling.links(members, groups))
    neighbour_links = tiling.links(members, groups, reach=1)
    classes = stage(_assign_class_ids(stage(cliques.union(neighbour_links)), stage))
    # Each group gets dedicated blocks, which small classes would leave almost empty.
    is_large = 2 * F.col("n") > tiling.block_sets
    large_classes = with_group_aggregates(
        classes, ["class_id"], "set_id", is_large, n=F.count("*")
    )
    remaining_links = tiling.links(
        large_node_sets,
        _with_dissimilar_group(
            large_classes.select("set_id", "class_id"), dissimilar_sets
        ),
    )
    return remaining_links.union(classes.select("set_id", "class_id", F.lit(0)))


def _self_join(
    docs: DataFrame,
    forest: LSHForest,
    shingle_words: int,
    block_sets: int,
    find_links: Callable[[Tiling, DataFrame], DataFrame],
) -> DataFrame:
    docs_with_id = docs.dropna(subset="doc_id")
    with workspace(docs.sparkSession) as stage:
        sketches = stage(_compute_sketches(docs_with_id, forest, shingle_words))
        sets = stage(
            sketches.groupBy("digest", "size", "signature").agg(
                F.min("doc_id").alias("set_id"), F.count("*").alias("n_copies")
            )
        )
        members = stage(_get_candidate_sets(forest.settle(sets, stage), sets))
        tiling = Tiling(docs_with_id, forest, shingle_words, block_sets, stage)
        links = stage(find_links(tiling, members))

        link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
        set_classes = sets.join(
            link_counts.join(_assign_class_ids(links, stage), "set_id"),
            "set_id",
            "left",
        ).select(
            "digest",
            F.coalesce("class_id", "set_id").alias("class_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
            (F.col("n_copies") - 1).alias("n_copies"),
        )
        doc_classes = skew_join(
            sketches.select("doc_id", "digest"), set_classes, ["digest"]
        ).drop("digest")
        null_id_docs = docs.where(F.col("doc_id").isNull())
        return materialize(
            doc_classes.union(
                null_id_docs.select("doc_id", "doc_id", F.lit(0), F.lit(0))
            )
        )


def find_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    shingle_words: int = SHINGLE_WORDS,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id, class_id, n_links, n_copies`` for every document.

    Two documents are linked if the Jaccard similarity of their `shingle_sets` is at least the
    forest's threshold. ``n_links`` counts a document's matches, and ``n_copies`` counts those with
    identical shingles. ``class_id`` is the minimum id in its connected component. Every link is
    verified; the forest determines the false negative rate.

    Texts without words link only to identical texts, and null is treated as empty. Rows are
    deduplicated by id (see `deduplicate_by_id`). Rows with a null id have no links and a null
    class. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    return _self_join(docs, forest, shingle_words, block_sets, _find_all_links)


def _text_variants(
    texts: DataFrame, uncut: DataFrame, stage: Materializer
) -> DataFrame:
    """Return all texts and the originals of shortened ones, each with an ``owner`` and a new id."""
    size = F.octet_length("text")
    current_sizes = broadcast_if_small(
        stage(texts.select("doc_id", size.alias("n_left")))
    )
    originals = deduplicate_by_id(uncut.select("doc_id", "text")).join(
        current_sizes, "doc_id"
    )
    variants = texts.union(originals.where(F.col("n_left") < size).drop("n_left")).toDF(
        "owner", "text"
    )
    return stage(
        variants.dropna(subset="owner").withColumn(
            "doc_id", F.monotonically_increasing_id()
        )
    )


def _map_classes_to_doc_ids(variants: DataFrame, classes: DataFrame) -> DataFrame:
    """Return ``doc_id, class_id`` for variants in non-singleton classes, as source document ids."""
    joined = classes.join(variants.drop("text").hint("merge"), "doc_id")
    aggs = {"n": F.count("*"), "least": F.min("owner")}
    duplicates = with_group_aggregates(
        joined, ["class_id"], "owner", F.col("n") > 1, **aggs
    )
    return duplicates.select("owner", "least").toDF("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    shingle_words: int = SHINGLE_WORDS,
    block_sets: int = BLOCK_SETS,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep the lowest-id row of each `find_near_duplicates` class, plus rows with a null id.

    Removing shared passages from a near-duplicate hides its similarity. If the original documents
    are passed as ``uncut``, each shortened document is therefore compared using both texts, and is
    dropped if either is in a class with a lower id. Originals no longer in ``docs`` are ignored.
    """

    def find_classes(texts: DataFrame) -> DataFrame:
        return _self_join(
            texts, forest, shingle_words, block_sets, _find_connecting_links
        )

    docs = deduplicate_by_id(docs)
    texts = docs.select("doc_id", "text")
    if uncut is None:
        classes = find_classes(texts)
    else:
        with workspace(docs.sparkSession) as stage:
            variants = _text_variants(texts, uncut, stage)
            classes = materialize(
                _map_classes_to_doc_ids(variants, find_classes(variants.drop("owner")))
            )
    duplicate_ids = classes.where(F.col("doc_id") != F.col("class_id")).select("doc_id")
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
