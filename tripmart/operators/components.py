"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.frames import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in the undirected edge list (`a`, `b`).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node is
    mapped to the node with the lowest hash among itself and its neighbours. This shrinks even a
    long chain by a constant factor, so the iteration count is logarithmic in the size of the
    largest component.

    Each component is labelled with one of its node ids. Node ids must be integers. Self-loops are
    ignored.
    """
    contractions = []
    edges = _canonicalise_edges(edges)
    while not contractions or not edges.isEmpty():
        representatives = cut_lineage(
            _choose_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            joined = edges.join(
                representatives.withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = _canonicalise_edges(edges)

    # Compose the mappings in reverse order, so that each is joined only with a smaller one.
    components = contractions.pop()
    for contraction in reversed(contractions):
        joined = contraction.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return cut_lineage(ordered.filter(F.col("a") != F.col("b")).distinct())


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidate_hash = F.xxhash64(F.lit(seed), "offer")
    incident_edges = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    candidates = incident_edges.select(
        "node", F.explode(F.array("a", "b")).alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", candidate_hash).alias("component")
    )
