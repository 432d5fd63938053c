"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.plans.skew import heavy_keys, skew_join_with_heavy_keys
from playledger.sources.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges.select(
            F.inline(F.array(F.struct("a", "b"), reversed_edge))
        ).distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: whichever of it and its neighbours has the lowest seeded hash."""
    min_neighbour = F.min_by("b", F.xxhash64(F.lit(seed), "b"))
    neighbour_is_leader = F.xxhash64(F.lit(seed), min_neighbour) < F.xxhash64(
        F.lit(seed), "a"
    )
    leader = F.when(neighbour_is_leader, min_neighbour).otherwise(F.col("a"))
    return edges.groupBy("a").agg(leader.alias("leader")).withColumnRenamed("a", "node")


def _relabel_nodes(
    df: DataFrame, node_col: str, labels: DataFrame, heavy_nodes: DataFrame | None
) -> DataFrame:
    """Relabel the nodes in ``node_col`` found in ``labels``. Only ``heavy_nodes`` may be skewed."""
    heavy_join_keys = None if heavy_nodes is None else heavy_nodes.toDF(node_col)
    joined = skew_join_with_heavy_keys(
        df, labels.toDF(node_col, "_label"), [node_col], "left", heavy_join_keys
    )
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node in the edge list ``a, b``, ignoring self-loops.

    A component is identified by one of its nodes. Each iteration contracts every node into its
    leader, which shrinks the graph by a constant factor on average, so even a long chain takes a
    logarithmic number of iterations. Labels are then propagated back to the original nodes.
    """
    edges = _symmetrize_edges(edges)
    contractions = []
    for seed in count():
        leaders = _elect_leaders(edges, seed)
        heavy_nodes = heavy_keys(edges, ["a"])
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, leaders, heavy_nodes)
        edges = _symmetrize_edges(edges)
        if edges.isEmpty():
            break
        contractions.append((leaders, heavy_nodes))

    for previous_leaders, heavy_nodes in reversed(contractions):
        leaders = _relabel_nodes(previous_leaders, "leader", leaders, heavy_nodes)
    return leaders.withColumnRenamed("leader", "component")
