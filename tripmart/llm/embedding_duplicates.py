"""Near-duplicate detection for embeddings using cross-polytope LSH.

Candidates that share a bucket are verified by cosine similarity to build connected components.
Links are then counted within each component. A component's *core* is the set of vectors within half
the threshold angle of its centroid. All core vectors are linked to each other, so even a very large
cluster of near-duplicates needs only a sum. Every other vector is compared with its whole component
or, when cheaper (e.g. in a long chain), only with the members of its buckets. Comparisons run in
tiles of bounded size, which return counts rather than pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import cross_polytope, linking
from tripmart.llm.columns import dot, let
from tripmart.llm.cross_polytope import MIN_DIMENSIONS, Index
from tripmart.operators.frames import cut_lineage

# Minimum size in bytes assigned to a vector, which caps the number of rows per tile.
_MIN_SIZE = 4096
_CHUNK_VALUES = 1 << 16
# Prevents rounding errors from including a borderline vector in a core.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class Settings:
    """Settings for near-duplicate detection.

    Every vector is indexed, and `recall` is the target for pairs at the threshold. Index parameters
    are fitted on at most `sample_limit` distinct vectors, sampled by hash.
    """

    threshold: float = 0.95
    recall: float = 0.999
    sample_limit: int = 1000
    seed: int = 0
    block_size: int = linking.BLOCK_SIZE


def link_vectors(vectors: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Compute `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    `n_links` counts the other rows whose double-precision cosine similarity meets the threshold.
    `component_id` is the minimum id in the connected component, and rows with that id are `kept`.
    Null, empty and zero vectors have no links, nor do vectors with null or non-finite values.
    Vectors of different lengths never link. Duplicate rows link to each other. Rows with null ids
    are linked normally but never supply the component id. Other columns are ignored.
    """
    rows = vectors.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_valid = F.coalesce(
        is_finite & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    valid_rows = rows.filter(is_valid).withColumn(
        "digest", F.sha2(F.to_json("embedding"), 256)
    )
    distinct_vectors = valid_rows.groupBy("digest").agg(
        F.min("vec_id").alias("least_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    nodes = cut_lineage(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )
    size = F.greatest(8 * F.size("embedding"), F.lit(_MIN_SIZE)).alias("size")
    items = nodes.select("node", size, "copies", "embedding")

    buckets = nodes.select("node", "embedding").mapInArrow(
        partial(_assign_buckets, index=_fit_index(nodes, settings)),
        "node long, bucket long",
    )
    buckets = cut_lineage(buckets)
    matcher = partial(_CosineMatcher, threshold=settings.threshold)
    join_items = partial(items.join, on="node")
    components = cut_lineage(
        linking.link_buckets(buckets, join_items, matcher, settings.block_size)
    )
    components = _with_component_ids(components, nodes)
    link_stats = (
        nodes.select("node", "digest", "copies", "least_id")
        .join(components.select("node", "component_id"), "node", "left")
        .join(
            _count_neighbour_links(components, buckets, items, settings), "node", "left"
        )
        .select(
            "digest",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "least_id").alias("component_id"),
        )
    )
    # Most vectors have no links and can be left out of the lookup table.
    joined = valid_rows.join(
        linking.prepare_group_lookup(link_stats.filter("n_links > 0")), "digest", "left"
    )
    valid_results = joined.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    invalid_results = rows.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
    return valid_results.union(invalid_results).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _fit_index(nodes: DataFrame, settings: Settings) -> Index:
    """Fit an index on vectors of the most common length. It is used for all other lengths too."""
    sample = (
        nodes.orderBy("digest")
        .limit(settings.sample_limit)
        .select("embedding")
        .toArrow()[0]
    )
    if not len(sample):
        return Index(hashes=1, tables=1)
    lengths = pc.list_value_length(sample)
    unit_vectors = _units(sample.filter(pc.equal(lengths, pc.mode(lengths)[0]["mode"])))
    fit_args = settings.threshold, settings.recall, settings.seed
    return cross_polytope.fit(unit_vectors, nodes.count(), *fit_args)


def _units(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise vectors of equal length, rescaling them first to avoid overflow."""
    matrix = pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], index: Index
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for length in np.unique(lengths):
            sub_batch = batch.filter(lengths == length)
            chunk_size = max(_CHUNK_VALUES // max(length, MIN_DIMENSIONS), 256)
            for chunk in (
                sub_batch.slice(i, chunk_size)
                for i in range(0, len(sub_batch), chunk_size)
            ):
                buckets = index.buckets(_units(chunk["embedding"]))
                nodes = np.repeat(chunk["node"].to_numpy(), buckets.shape[1])
                yield pa.record_batch({"node": nodes, "bucket": buckets.reshape(-1)})


class _CosineMatcher:
    """Match vectors by cosine similarity. `screen` is exact, so `confirm` is a no-op."""

    def __init__(self, tile: pa.Table, threshold: float):
        self._units = _units(tile["embedding"])
        self._threshold = threshold

    def screen(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[
            self._units[candidates] @ self._units[probe] >= self._threshold
        ]

    def confirm(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        return candidates


def _with_component_ids(components: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add `component_id` to each node, dropping single-node components."""
    grouped = components.join(nodes.select("node", "least_id"), "node").groupBy(
        "component"
    )
    component_ids = grouped.agg(
        F.min("least_id").alias("component_id"), F.count("*").alias("nodes")
    )
    return components.join(
        linking.prepare_group_lookup(component_ids.filter("nodes > 1")), "component"
    )


def _count_neighbour_links(
    components: DataFrame, buckets: DataFrame, items: DataFrame, settings: Settings
) -> DataFrame:
    def count_tile_links(tile: pa.Table) -> pa.Table:
        probes, targets, is_candidate = linking.get_candidate_pairs(tile)
        unit_vectors = _units(tile["embedding"])
        copies = tile["copies"].to_numpy()
        is_link = is_candidate & (
            unit_vectors[probes] @ unit_vectors[targets].T >= settings.threshold
        )
        endpoints = np.concatenate([probes, targets])
        link_counts = np.concatenate(
            [is_link @ copies[targets], copies[probes] @ is_link]
        )
        return pa.table({"node": tile["node"].take(endpoints), "links": link_counts})

    members = components.select(F.col("component").alias("group"), "node")
    members = _with_core_flags(members, items, settings.threshold)
    roles = members.select("group", "node", (~F.col("is_core")).alias("is_probe"))
    roles = _split_large_components(roles, buckets, settings.block_size // _MIN_SIZE)
    tile_links = linking.compare_in_tiles(
        roles, items, count_tile_links, "node long, links long", settings.block_size
    )
    core = members.filter("is_core")
    core_sizes = linking.prepare_group_lookup(
        core.groupBy("group").agg(F.sum("copies").alias("total"))
    )
    core_links = core.join(core_sizes, "group").select(
        "node", F.col("total") - F.col("copies")
    )
    return (
        tile_links.union(core_links).groupBy("node").agg(F.sum("links").alias("links"))
    )


def _split_large_components(
    roles: DataFrame, buckets: DataFrame, tile_rows: int
) -> DataFrame:
    """Split components that span several tiles by bucket, when that reduces comparisons."""
    comparisons = (F.count_if("is_probe") * (F.count("*") - 1.0)).alias("comparisons")
    large_groups = (
        roles.groupBy("group")
        .agg(comparisons)
        .filter(F.col("comparisons") > tile_rows**2)
    )
    if not large_groups.count():
        return roles
    large_groups = linking.prepare_group_lookup(large_groups.toDF("group", "whole"))
    bucketed = cut_lineage(roles.join(large_groups, "group").join(buckets, "node"))
    bucket_costs = bucketed.groupBy("group", "whole", "bucket").agg(comparisons)
    group_costs = bucket_costs.groupBy("group", "whole").agg(
        F.sum("comparisons").alias("by_bucket")
    )
    split_groups = linking.prepare_group_lookup(
        group_costs.filter("by_bucket < whole").select("group")
    )
    active_buckets = linking.prepare_group_lookup(
        bucket_costs.filter("comparisons > 0").join(split_groups, "group")
    )
    regrouped = bucketed.join(active_buckets, ["group", "bucket"], "semi").select(
        F.xxhash64("group", "bucket").alias("group"), "node", "is_probe"
    )
    return roles.join(split_groups, "group", "anti").unionByName(regrouped)


def _with_core_flags(
    members: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Return each member's `group`, `node` and `copies`, with an `is_core` flag for that group."""
    unit_vector = _l2_normalise(F.col("embedding")).alias("unit")
    normalised = cut_lineage(
        members.join(items, "node").select("group", "node", "copies", unit_vector)
    )
    sums = (
        normalised.select("group", F.posexplode("unit"))
        .groupBy("group", "pos")
        .sum("col")
    )
    sorted_sums = F.array_sort(
        F.collect_list(F.struct("pos", F.col("sum(col)").alias("total")))
    )
    centroids = sums.groupBy("group").agg(sorted_sums["total"].alias("centre"))
    # Centroid rows are too wide to broadcast based on row count. A shuffle join can split a
    # skewed group.
    centroids = cut_lineage(
        centroids.withColumn("centre", _l2_normalise(F.col("centre")))
    )
    half_angle_cosine = math.cos(math.acos(min(threshold, 1)) / 2)
    is_near_centroid = (
        dot(F.col("unit"), F.col("centre")) >= half_angle_cosine + _CORE_MARGIN
    )
    is_core = F.coalesce(is_near_centroid, F.lit(False)).alias("is_core")
    return cut_lineage(
        normalised.join(centroids, "group").select("group", "node", "copies", is_core)
    )


def _l2_normalise(vector: Column) -> Column:
    """L2-normalise a vector in the JVM, like `_units`. A zero vector yields null elements."""

    def divide_elements(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: F.transform(values, lambda x: F.try_divide(x, d)))

    scaled = divide_elements(
        vector, F.greatest(F.array_max(vector), -F.array_min(vector))
    )
    return let(
        scaled, lambda values: divide_elements(values, F.sqrt(dot(values, values)))
    )
