"""Multi-start k-means that runs to convergence, with all starts sharing each scan of the data.

Only centroids are collected to the driver. Each iteration prunes the third of the starts with the
highest cost until only the best remains, which then runs to convergence.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.frames import cut_lineage

NUM_STARTS = 48

# One list of centroids per start.
_CentroidSets = list[list[list[float]]]


def kmeans(
    df: DataFrame, vector_col: str, k: int, starts: int = NUM_STARTS
) -> DataFrame:
    """Add each point's `cluster` and its Euclidean `distance` to that cluster's centroid.

    Produces k non-empty clusters, or fewer if there are fewer than k distinct vectors. Every
    point is assigned to its nearest centroid.
    """
    df = cut_lineage(df)
    vectors_df = df.select(F.col(vector_col).alias("vector"))
    candidates = _init_centroids(vectors_df, k, starts)
    if not candidates[0]:
        return df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    while True:
        updated = _lloyd_iteration(vectors_df, candidates)
        if len(candidates) == 1 and np.allclose(
            updated, candidates, rtol=1e-12, atol=1e-14
        ):
            break
        candidates = updated[: max(2 * len(updated) // 3, 1)]
    nearest = _nearest(F.col(vector_col), _centroids_literal(candidates)[0]).alias(
        "nearest"
    )
    return df.select("*", nearest).select(
        *df.columns, "nearest.cluster", "nearest.distance"
    )


def _centroids_literal(centroid_sets: _CentroidSets) -> Column:
    return F.from_json(F.lit(json.dumps(centroid_sets)), "array<array<array<double>>>")


def _nearest(vector: Column, centroids: Column) -> Column:
    def compute_distance(centroid: Column, cluster: Column) -> Column:
        squared_diffs = F.zip_with(vector, centroid, lambda x, c: (x - c) * (x - c))
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(distance.alias("distance"), cluster.alias("cluster"))

    return F.array_min(F.transform(centroids, compute_distance))


def _assign_clusters(vectors_df: DataFrame, centroid_sets: _CentroidSets) -> DataFrame:
    """Return one row per vector and `start`, with the nearest `cluster` and its `distance`."""
    nearest = F.transform(
        _centroids_literal(centroid_sets),
        lambda centroids: _nearest(F.col("vector"), centroids),
    )
    exploded_df = vectors_df.select(
        "vector", F.posexplode(nearest).alias("start", "nearest")
    )
    return exploded_df.select("vector", "start", "nearest.*")


def _init_centroids(vectors_df: DataFrame, k: int, num_starts: int) -> _CentroidSets:
    """Initialize with k-means++, sampling by squared distance to the nearest chosen centroid."""
    centroid_sets: _CentroidSets = [[] for _ in range(num_starts)]
    for draw in range(k):
        weight = F.coalesce(F.col("distance") ** 2, F.lit(1.0))
        random_int = (
            F.shiftrightunsigned(F.xxhash64("vector", "start", F.lit(draw)), 11) + 1
        )
        # Weighted sampling: an exponential key is smallest with probability proportional to its rate.
        sample_key = -F.log(random_int / float(1 << 53)) / weight
        eligible_df = _assign_clusters(vectors_df, centroid_sets).filter(weight > 0)
        for start, centroid in (
            eligible_df.groupBy("start").agg(F.min_by("vector", sample_key)).collect()
        ):
            centroid_sets[start].append(centroid)
    return centroid_sets


def _lloyd_iteration(
    vectors_df: DataFrame, centroid_sets: _CentroidSets
) -> _CentroidSets:
    """Update centroids and sort starts by cost. Reseed empty clusters with the farthest point."""
    shape = np.shape(centroid_sets)
    assigned_df = _assign_clusters(vectors_df, centroid_sets)
    coords_df = assigned_df.select("start", "cluster", F.posexplode("vector"))
    coords_df = coords_df.groupBy("start", "cluster", "pos").agg(
        F.avg("col"), F.var_pop("col") * F.count("*")
    )
    means = np.full(shape, np.nan)
    costs = np.zeros(len(centroid_sets))
    for start, cluster, dim, mean, squared_error in sorted(coords_df.collect()):
        means[start, cluster, dim] = mean
        costs[start] += squared_error
    if (is_empty := np.isnan(means[:, :, 0])).any():
        farthest = dict(
            assigned_df.groupBy("start").agg(F.max_by("vector", "distance")).collect()
        )
        for start, cluster in np.argwhere(is_empty):
            means[start, cluster] = farthest[start]
    return means[np.argsort(costs, kind="stable")].tolist()
