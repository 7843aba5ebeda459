"""All-pairs shortest paths in a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.frames import broadcast_if_small, cut_lineage

# Cost and hop count are packed into one integer, cost * _HOP_LIMIT + hops. Its minimum is the
# cheapest path with the fewest hops, which a plain hash aggregate can find.
_HOP_LIMIT = 2**20


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the minimum `cost`, and the fewest `hops` at that cost, per `source` and `target`.

    Edges (`source`, `target`, `cost`) must have non-negative integer costs. Unreachable pairs are
    omitted. Each iteration extends only the newly improved paths by one edge, using only edges
    that are still the best known path between their endpoints. Dense graphs have few of those.
    """
    length = (F.col("cost") * _HOP_LIMIT + 1).alias("length")
    direct_df = edges_df.filter(F.col("source") != F.col("target")).select(
        "source", "target", length
    )
    paths_df = cut_lineage(direct_df.withColumn("is_new", F.lit(True)))
    hops = F.pmod("length", _HOP_LIMIT)

    while not paths_df.filter("is_new").isEmpty():
        one_hop_df = (
            paths_df.filter(hops == 1).drop("is_new").toDF("target", "next", "step")
        )
        candidates_df = (
            paths_df.filter("is_new")
            .join(broadcast_if_small(one_hop_df), "target")
            .filter("source != next")
            .selectExpr("source", "next", "length + step", "true")
        )
        grouped = (
            paths_df.withColumn("is_new", F.lit(False))
            .union(candidates_df)
            .groupBy("source", "target")
        )
        is_improved = F.expr(
            "min(length) IS DISTINCT FROM min(length) FILTER (WHERE NOT is_new)"
        )
        paths_df = cut_lineage(
            grouped.agg(F.min("length").alias("length"), is_improved.alias("is_new"))
        )

    cost = F.shiftright("length", _HOP_LIMIT.bit_length() - 1)
    return paths_df.select("source", "target", cost.alias("cost"), hops.alias("hops"))
