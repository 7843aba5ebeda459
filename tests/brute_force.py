"""Brute-force reference implementations of the graph operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from itertools import product

import numpy as np

Edges = Mapping[tuple[int, int], int]


def get_nodes(edges) -> list[int]:
    return sorted({node for edge in edges for node in edge})


def components(edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in get_nodes(edges)}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def pagerank(edges: Edges, damping: float = 0.85) -> dict[int, float]:
    """Approximate PageRank as the random walk's distribution after 1024 steps."""
    nodes = get_nodes(edges)
    weights = np.array(
        [[edges.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    weights[weights.sum(axis=1) == 0] = 1
    transition = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition, 1024)[0]))


def shortest_paths(edges: Edges) -> dict[tuple[int, int], tuple[int, int]]:
    """Return the minimum (cost, hops) for each connected pair, using Floyd-Warshall."""
    dist = {(src, dst): (cost, 1) for (src, dst), cost in edges.items() if src != dst}
    for via, src, dst in product(get_nodes(edges), repeat=3):
        if src != dst and (src, via) in dist and (via, dst) in dist:
            candidate = tuple(x + y for x, y in zip(dist[src, via], dist[via, dst]))
            dist[src, dst] = min(dist.get((src, dst), candidate), candidate)
    return dist


def modularity(edges: Edges, community_by_node: Mapping[int, object]) -> float:
    total_weight = sum(edges.values())
    internal_weight = 0
    volumes = Counter()
    for (src, dst), weight in edges.items():
        internal_weight += weight * (community_by_node[src] == community_by_node[dst])
        volumes[community_by_node[src]] += weight
        volumes[community_by_node[dst]] += weight
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )
