"""Join-based Louvain community detection for weighted, undirected graphs.

Each iteration finds the best neighbouring community for every node and lets half of the nodes move
at once. When modularity stops improving, each community is contracted into a single node, which
gives the smaller graph of the next level.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.frames import cut_lineage

# Minimum modularity gain for an iteration to count as progress.
_MIN_GAIN = 1e-4

# It takes two iterations for every node to be eligible to move.
_MAX_STALLED_PASSES = 2


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return the `community` of each `node` in the edge list (`a`, `b`, `weight`).

    Each community is labelled with its smallest node id. Node ids and weights must be integers.
    The result is deterministic.
    """
    adjacency = _sum_edge_weights(
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", "weight")
    )
    total_weight = adjacency.select(F.sum("weight")).first()[0]
    membership = adjacency.select(
        F.col("a").alias("node"), F.col("a").alias("community")
    ).distinct()
    while (
        total_weight
        and (merges := _find_best_merges(adjacency, total_weight)) is not None
    ):
        membership = _relabel(membership, merges, "community")
        adjacency = _sum_edge_weights(
            _relabel(_relabel(adjacency, merges, "a"), merges, "b")
        )
    return membership.select("node", "community")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return cut_lineage(edges.groupBy("a", "b").agg(F.sum("weight").alias("weight")))


def _relabel(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    joined = df.join(merges.withColumnRenamed("node", column), column)
    return joined.drop(column).withColumnRenamed("merged", column)


def _find_best_merges(adjacency: DataFrame, total_weight: int) -> DataFrame | None:
    """Run the local moving phase and map each `node` to its community's smallest node, `merged`.

    Return None if modularity does not improve.
    """
    degrees = adjacency.groupBy(F.col("a").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    labels = degrees.withColumn("community", F.col("node"))
    best_labels = labels
    best_modularity = float("-inf")
    best_iteration = 0
    for iteration in count():
        moves = cut_lineage(_score_moves(adjacency, labels, total_weight))
        improves_modularity = F.col("gain") > F.col("staying") + 1e-9 * F.col("degree")
        summary = moves.select(
            F.sum("staying") / total_weight, F.count_if(improves_modularity)
        )
        modularity, improving_move_count = summary.first()
        if modularity > best_modularity + _MIN_GAIN:
            best_labels = moves
            best_modularity = modularity
            best_iteration = iteration
        if (
            not improving_move_count
            or iteration - best_iteration >= _MAX_STALLED_PASSES
        ):
            break
        is_eligible = (
            F.pmod(F.xxhash64("node", F.lit(iteration // 2)), F.lit(2)) == iteration % 2
        )
        next_community = F.when(
            improves_modularity & is_eligible, F.col("choice")
        ).otherwise(F.col("community"))
        labels = moves.select("node", "degree", next_community.alias("community"))
    if not best_iteration:
        return None
    representatives = best_labels.groupBy("community").agg(
        F.min("node").alias("merged")
    )
    return cut_lineage(
        best_labels.join(representatives, "community").select("node", "merged")
    )


def _score_moves(
    adjacency: DataFrame, labels: DataFrame, total_weight: int
) -> DataFrame:
    """Score each node's candidate communities by modularity gain.

    Return its current score (`staying`), best candidate (`choice`) and score there (`gain`).
    """
    neighbour_labels = labels.select(
        F.col("node").alias("b"), F.col("community").alias("option")
    )
    neighbour_weights = (
        adjacency.filter("a != b")
        .join(neighbour_labels, "b")
        .selectExpr("a AS node", "option", "weight")
    )
    community_weights = neighbour_weights.union(
        labels.select("node", "community", F.lit(0))
    )
    community_weights = community_weights.groupBy("node", "option").agg(
        F.sum("weight").alias("weight")
    )
    volumes = labels.groupBy(F.col("community").alias("option")).agg(
        F.sum("degree").alias("volume"), F.count("*").alias("size")
    )
    is_current_community = F.col("option") == F.col("community")
    volume_without_node = F.col("volume") - F.when(
        is_current_community, F.col("degree")
    ).otherwise(0)
    gain = F.col("weight") - F.col("degree") * (volume_without_node / total_weight)
    # Two singleton communities would swap labels forever, so only the higher node id may move.
    is_swap = F.expr("size = 1 AND community = node AND option > node")
    candidates = (
        community_weights.join(volumes, "option").join(labels, "node").filter(~is_swap)
    )
    return candidates.groupBy("node", "degree", "community").agg(
        F.max(F.when(is_current_community, gain)).alias("staying"),
        F.max_by("option", F.struct(gain, "option")).alias("choice"),
        F.max(gain).alias("gain"),
    )
