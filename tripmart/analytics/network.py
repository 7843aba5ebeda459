"""Graph analytics with zones as nodes and the routes between them as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.analytics.travel import get_trip_durations
from tripmart.functions import trip
from tripmart.functions.trip import ROUTE
from tripmart.operators.communities import detect_communities
from tripmart.operators.frames import cut_lineage
from tripmart.operators.pagerank import pagerank
from tripmart.operators.quantiles import percentile_rank, values_at_ranks
from tripmart.operators.shortest_paths import shortest_paths

# With fewer trips than this, a route's median time is too unreliable to use in a path.
MIN_LEG_TRIPS = 3


def compute_zone_pagerank(valid_df: DataFrame) -> DataFrame:
    """Compute each zone's PageRank, with edges weighted by trip count."""
    edges_df = _count_trips_by_route(valid_df).toDF("source", "target", "weight")
    return pagerank(edges_df).toDF("location_id", "flow_rank")


def find_fastest_paths(valid_df: DataFrame) -> DataFrame:
    """Find the shortest travel time between each pair of zones connected by one or more legs.

    A leg is a route between different zones with enough trips. Its cost is their median duration.
    """
    durations_df = get_trip_durations(valid_df).filter(
        F.col(ROUTE[0]) != F.col(ROUTE[1])
    )
    medians_df = values_at_ranks(
        durations_df, ROUTE, "seconds", {"cost": percentile_rank(50)}
    )
    edges_df = medians_df.filter(F.col("value_count") >= MIN_LEG_TRIPS).drop(
        "value_count"
    )
    edges_df = cut_lineage(edges_df.toDF("source", "target", "cost"))
    direct_df = edges_df.withColumnRenamed("cost", "direct_seconds")
    return (
        shortest_paths(edges_df)
        .join(direct_df, ["source", "target"], "left")
        .toDF(
            "from_location_id",
            "to_location_id",
            "best_seconds",
            "leg_count",
            "direct_seconds",
        )
    )


def detect_service_areas(valid_df: DataFrame) -> DataFrame:
    """Group zones into communities by trip volume, each identified by its lowest zone id."""
    edges_df = cut_lineage(
        _count_trips_by_route(valid_df).toDF("a", "b", "weight").filter("a != b")
    )
    endpoints_df = edges_df.select(F.explode(F.array("a", "b")).alias("node"), "weight")
    degrees_df = endpoints_df.groupBy("node").agg(F.sum("weight"))
    return degrees_df.join(detect_communities(edges_df), "node").toDF(
        "location_id", "trip_ends", "community_id"
    )


def _count_trips_by_route(valid_df: DataFrame) -> DataFrame:
    return valid_df.groupBy(*trip.route()).count().dropna()
