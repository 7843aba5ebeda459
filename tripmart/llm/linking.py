"""Cluster verified near duplicates from hash buckets without enumerating each bucket's pairs.

Two nodes are linked if they share a bucket and match. Bucket sizes are not capped, yet a large
group of duplicates is processed in linear time:

1. Compare each node with one *pivot*, the most central node in its largest bucket. This resolves
   nearly all nodes in a group of duplicates.
2. If the caller provides an exact filter, split buckets that still have many unresolved nodes into
   subgroups within which a match is possible.
3. In each group that still spans multiple clusters, compare a subset of nodes, the *probes*, with
   all members. This runs in tiles of bounded size. A pair is compared only in the first group it
   shares, and only if it is not already connected.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.components import connected_components
from tripmart.operators.frames import broadcast_if_small, cut_lineage

# Approximate total `size`, in bytes, of each of the two node blocks compared in a tile.
BLOCK_SIZE = 4 << 20

# A bucket with at most this many nodes outside its largest cluster takes linear time unsplit.
_LARGE_GROUP_THRESHOLD = 32

_BATCH_GROWTH = 8


class Matcher(Protocol):
    """Compares rows within a tile, identified by row index."""

    def screen(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass a cheap prefilter, most likely matches first."""

    def confirm(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the prefiltered candidates that actually match the probe."""


class CandidatePairs(NamedTuple):
    """Row indices of a tile's probes and targets, with a mask of the pairs to compare."""

    probes: np.ndarray
    targets: np.ndarray
    is_due: np.ndarray


def link_buckets(
    buckets: DataFrame,
    load_contents: Callable[[DataFrame], DataFrame],
    matcher_factory: Callable[[pa.Table], Matcher],
    block_size: int = BLOCK_SIZE,
    assign_subgroups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Assign a `component` to each `node` that shares a `bucket` with another. IDs are integers.

    `load_contents` receives only those nodes and returns `node`, `size` in bytes, and any columns
    the matcher needs. `assign_subgroups` receives the contents of large unresolved buckets and
    returns `node`, `part` and `is_anchor`. Any two matching nodes must share a `part` in which at
    least one of them is an anchor.
    """
    bucket_sizes = (
        buckets.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    shared_buckets = cut_lineage(
        buckets.join(prepare_group_lookup(bucket_sizes), "bucket")
    )
    nodes = cut_lineage(
        shared_buckets.groupBy("node").agg(
            F.sum("members").alias("centrality"),
            F.max_by("bucket", F.struct("members", "bucket")).alias("largest"),
        )
    )
    items = cut_lineage(load_contents(nodes.select("node")))

    def find_verified_edges(members: DataFrame) -> DataFrame:
        def find_tile_edges(tile: pa.Table) -> pa.Table:
            return _spanning_links(tile, matcher_factory(tile))

        return cut_lineage(
            compare_in_tiles(
                members, items, find_tile_edges, "a long, b long", block_size
            )
        )

    pivot_edges = find_verified_edges(_group_by_pivot(shared_buckets, nodes))
    joined = nodes.join(pivot_edges, F.col("node") == F.col("b"), "left")
    labels = cut_lineage(joined.select("node", F.coalesce("a", "node").alias("label")))
    inter_pivot_edges = pivot_edges.join(
        pivot_edges.select(F.col("a").alias("b")).distinct(), "b", "semi"
    )

    members = shared_buckets.join(labels, "node")
    groups = _find_unresolved_groups(
        members.selectExpr("bucket AS group", "node", "label", "true AS is_anchor")
    )
    if assign_subgroups:
        groups = _split_large_groups(cut_lineage(groups), items, assign_subgroups)
    edges = find_verified_edges(groups.drop("probes")).unionByName(inter_pivot_edges)
    components = connected_components(edges).withColumnRenamed("node", "label")
    component = F.coalesce("component", "label").alias("component")
    return labels.join(prepare_group_lookup(components), "label", "left").select(
        "node", component
    )


def compare_in_tiles(
    members: DataFrame,
    items: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply `compare` to tiles in which `get_candidate_pairs` pairs each probe with its whole group.

    `members` has `group`, `node` and `is_probe`; `items` has `node`, `size` and the contents. A
    tile is one block of probes and one block of members. Groups with identical members are
    deduplicated.
    """

    def count_blocks(size: Column) -> Column:
        return F.ceil(F.sum(size) / block_size).cast("int")

    members = cut_lineage(members.join(items.select("node", "size"), "node"))
    grid = members.groupBy("group").agg(
        count_blocks(F.when(F.col("is_probe"), F.col("size"))).alias("rows"),
        count_blocks(F.col("size")).alias("columns"),
        F.bit_xor(F.xxhash64("node", "is_probe")).alias("roster"),
    )
    min_aggs = (F.min(name).alias(name) for name in ("group", "rows", "columns"))
    grid = grid.filter("rows > 0").groupBy("roster").agg(*min_aggs).drop("roster")
    row, column = (F.pmod(F.hash("node"), count) for count in ("rows", "columns"))

    def make_tile_key(row_index: Column, column_index: Column) -> Column:
        return F.struct(row_index.alias("tile_row"), column_index.alias("tile_column"))

    target_tiles = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1), lambda i: make_tile_key(i, column)
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1), lambda i: make_tile_key(row, i)
    )
    tiles = F.when(
        F.col("is_probe"), F.array_union(target_tiles, probe_tiles)
    ).otherwise(target_tiles)
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("group")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_groups = F.collect_list(F.struct("group", "is_probe")).over(preceding_window)
    assignments = members.join(prepare_group_lookup(grid), "group").withColumn(
        "earlier", prior_groups
    )
    role_flags = {
        "in_row": F.col("is_probe") & (F.col("tile_row") == row),
        "in_column": F.col("tile_column") == column,
    }
    assignments = (
        assignments.select("*", F.inline(tiles))
        .withColumns(role_flags)
        .drop("size", "rows", "columns")
    )
    tiled_items = assignments.join(items, "node")
    return tiled_items.groupBy("group", "tile_row", "tile_column").applyInArrow(
        compare, schema
    )


def get_candidate_pairs(tile: pa.Table) -> CandidatePairs:
    """Return the pairs to compare in this tile.

    Each pair is assigned to exactly one tile, in the first shared group where either is a probe.
    """
    probes, targets = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("in_row", "in_column")
    )
    nodes = tile["node"].to_numpy()
    pair_mask = (nodes[probes, None] < nodes[targets]) | ~tile["is_probe"].to_numpy()[
        targets
    ]

    prior_groups = tile["earlier"].combine_chunks()
    groups, was_probe = (
        field.to_numpy(False) for field in prior_groups.flatten().flatten()
    )
    if len(groups):
        order = np.argsort(groups)
        rows = prior_groups.value_parent_indices().to_numpy()[order]
        was_probe = was_probe[order]
        _, starts, sizes = np.unique(
            groups[order], return_index=True, return_counts=True
        )
        already_paired = np.zeros((len(tile), len(tile)), bool)
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            group_rows = rows[start : start + size]
            already_paired[
                group_rows[was_probe[start : start + size], None], group_rows
            ] = True
        pair_mask &= ~(already_paired | already_paired.T)[probes[:, None], targets]
    return CandidatePairs(probes, targets, pair_mask)


def prepare_group_lookup(groups: DataFrame) -> DataFrame:
    """Prepare a narrow lookup table, with one row per group, for joining to the group members.

    Small tables are broadcast. Large ones use a standalone shuffle, whose skewed partitions
    adaptive query execution can split. It cannot split a shuffle shared with an aggregation.
    """
    return broadcast_if_small(cut_lineage(groups))


def _group_by_pivot(shared_buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Group nodes by pivot, making the pivot the only probe in its group.

    If two nodes are each other's pivot, one may skip the pair as already compared. That node then
    keeps its own label, which the other adopts.
    """
    pivot = F.max_by("node", F.struct("centrality", "node")).alias("group")
    pivots = shared_buckets.join(nodes, "node").groupBy("bucket").agg(pivot)
    node_pivots = nodes.join(
        prepare_group_lookup(pivots), F.col("largest") == F.col("bucket")
    )
    node_pivots = node_pivots.filter("node != group")
    members = node_pivots.select(
        "group", F.explode(F.array("group", "node")).alias("node")
    ).distinct()
    return members.withColumns(
        {"label": F.col("node"), "is_probe": F.col("node") == F.col("group")}
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the members of groups with multiple labels and an anchor, plus a `probes` count.

    Every missing edge has an endpoint that is an anchor and an endpoint without the most common
    label. Either set of nodes can therefore serve as the probes, so each group uses the smaller.
    """
    label_counts = members.groupBy("group", "label").agg(
        F.count("*").alias("nodes"), F.count_if("is_anchor").alias("anchors")
    )
    group_stats = label_counts.groupBy("group").agg(
        F.max_by("label", F.struct("nodes", "label")).alias("commonest"),
        (F.sum("nodes") - F.max("nodes")).alias("outsiders"),
        F.sum("anchors").alias("anchors"),
    )
    return members.join(
        prepare_group_lookup(group_stats.filter("outsiders > 0 AND anchors > 0")),
        "group",
    ).selectExpr(
        "group",
        "node",
        "label",
        "if(anchors < outsiders, is_anchor, label != commonest) AS is_probe",
        "least(anchors, outsiders) AS probes",
    )


def _split_large_groups(
    groups: DataFrame,
    items: DataFrame,
    assign_subgroups: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    is_large = F.col("probes") > _LARGE_GROUP_THRESHOLD
    large_groups = groups.filter(is_large)
    if large_groups.isEmpty():
        return groups
    assignments = assign_subgroups(
        items.join(large_groups.select("node").distinct(), "node", "semi")
    )
    subgroups = large_groups.join(assignments, "node").withColumn(
        "group", F.xxhash64("group", "part")
    )
    return groups.filter(~is_large).unionByName(
        _find_unresolved_groups(cut_lineage(subgroups))
    )


def _spanning_links(tile: pa.Table, matcher: Matcher) -> pa.Table:
    """Return edges between labels, omitting those implied by earlier edges in the tile.

    Candidates are verified in growing batches because the first match often connects the rest.
    """
    labels = tile["label"].to_numpy()
    components = labels.copy()
    probes, targets, pair_mask = get_candidate_pairs(tile)
    edges = []
    for probe, target_mask in zip(probes, pair_mask):
        candidates = matcher.screen(
            probe, targets[target_mask & (components[targets] != components[probe])]
        )
        batch_size = 1
        while len(candidates):
            for match in matcher.confirm(probe, candidates[:batch_size]):
                if components[match] != components[probe]:
                    edges.append((labels[probe], labels[match]))
                    components[components == components[match]] = components[probe]
            candidates = candidates[batch_size:]
            batch_size = batch_size * _BATCH_GROWTH
            candidates = candidates[components[candidates] != components[probe]]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})
