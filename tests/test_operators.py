"""Tests for the generic operators against brute force, including large-input code paths."""

import math
import random
import statistics
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import (
    NAN,
    assert_same_rows,
    get_physical_plan,
    rows,
    create_df_from_tuples,
)
from tripmart.operators import frames
from tripmart.operators.communities import detect_communities
from tripmart.operators.components import connected_components
from tripmart.operators.effects import EffectsModel, Stage
from tripmart.operators.kmeans import kmeans
from tripmart.operators.pagerank import pagerank
from tripmart.operators.quantiles import medians, percentile_rank, values_at_ranks
from tripmart.operators.shortest_paths import shortest_paths

PERCENTS = (1, 25, 50, 90, 100)


def create_edges_df(spark, edges, *columns):
    data = [(*endpoints, weight) for endpoints, weight in edges.items()]
    return create_df_from_tuples(spark, data, **dict.fromkeys(columns, "bigint"))


def random_graph(node_id_limit, max_edges, weights, seed=0):
    rng = random.Random(seed)
    pairs = (
        tuple(rng.choices(range(-2, node_id_limit), k=2)) for _ in range(max_edges)
    )
    return {pair: rng.choice(weights) for pair in pairs}


def assert_quantiles_match(spark, groups, **options):
    data = [
        (key, value) for key, values in groups.items() for value in [*values, None, NAN]
    ]
    ranks = {f"p{percent}": percentile_rank(percent) for percent in PERCENTS}
    result_df = values_at_ranks(
        create_df_from_tuples(spark, data, k="bigint", v="double"),
        ["k"],
        "v",
        ranks,
        **options,
    )
    expected = {
        key: (
            len(group),
            *(sorted(group)[math.ceil(len(group) * p / 100) - 1] for p in PERCENTS),
        )
        for key, group in groups.items()
    }
    assert {row[0]: tuple(row[1:]) for row in result_df.collect()} == expected


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.none() | st.integers(0, 9),
        st.lists(st.floats(allow_nan=False), min_size=1),
        min_size=3,
    )
)
def test_quantiles_of_arbitrary_doubles(spark, groups):
    assert_quantiles_match(spark, groups)


def test_quantiles_split_oversized_bins_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROW_LIMIT", 0)
    rng = random.Random(0)
    groups = {
        1: [10 + rng.random() * 1e-7 for _ in range(500)],
        2: [7.5] * 400 + [0.0, -0.0, math.inf, -math.inf],
        None: [rng.gauss(0, 1) for _ in range(501)],
    }
    assert_quantiles_match(spark, groups, sort_limit=3)


def test_median_averages_middle_values_for_even_count(spark):
    groups = {1: [1.0, 1000.0], 2: [3.0], 3: [5.0, -1.0, 2.0, 2.5], 4: [1.0, 2.0, 9.0]}
    df = create_df_from_tuples(
        spark, [(k, v) for k in groups for v in groups[k]], k="bigint", v="double"
    )
    assert dict(medians(df, ["k"], "v", "m").select("k", "m").collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_tables_within_row_limit(
    spark, monkeypatch, size, is_broadcast
):
    monkeypatch.setattr(frames, "BROADCAST_ROW_LIMIT", 10)
    small_df = frames.broadcast_if_small(frames.cut_lineage(spark.range(size)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert (
            "Broadcast" in get_physical_plan(spark.range(10**9).join(small_df, "id"))
        ) == is_broadcast
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    edges = [(node, node + 1) for node in range(1000, 1400)]
    edges += [(2000, node) for node in range(2001, 2050)]
    edges += [edge for edge in random_graph(200, 120, [1]) if edge[0] != edge[1]] * 2
    labels_df = connected_components(
        create_df_from_tuples(spark, edges, a="bigint", b="bigint")
    )
    nodes_by_component = defaultdict(set)
    for node, component in labels_df.collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        edges
    )


@pytest.mark.parametrize("damping", [0.85, 0.3])
def test_pagerank_with_self_loops_and_dangling_nodes(spark, damping):
    edges = random_graph(15, 30, [1, 2, 50]) | {(20, 20): 3, (1, 21): 1}
    ranks_df = pagerank(
        create_edges_df(spark, edges, "source", "target", "weight"), damping
    )
    assert_same_rows(rows(ranks_df), brute_force.pagerank(edges, damping).items())


@pytest.mark.parametrize(
    "edges",
    [{(1, 1): 4}, {(node, node + 1): 1 for node in range(12)} | {(12, 3): 1}],
    ids=["one_node", "chain_into_a_cycle"],
)
def test_pagerank_with_immediate_or_slow_convergence(spark, edges):
    ranks_df = pagerank(create_edges_df(spark, edges, "source", "target", "weight"))
    assert_same_rows(rows(ranks_df), brute_force.pagerank(edges).items())


def test_pagerank_with_edges_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("tripmart.operators.pagerank.BROADCAST_ROW_LIMIT", 0)
    edges = {(node, 0): node for node in range(1, 30)} | {
        (0, 1): 1,
        (1, 2): 5,
        (2, 40): 1,
    }
    ranks_df = pagerank(create_edges_df(spark, edges, "source", "target", "weight"))
    assert_same_rows(rows(ranks_df), brute_force.pagerank(edges).items())


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    edges = random_graph(20, 50, [0, 1, 2, 3, 40]) | {
        (30, 31): 1,
        (31, 32): 1,
        (30, 32): 2,
    }
    paths = shortest_paths(
        create_edges_df(spark, edges, "source", "target", "cost")
    ).collect()
    assert {row[:2]: row[2:] for row in paths} == brute_force.shortest_paths(edges)


def test_community_detection_recovers_known_communities(spark):
    expected = {node: node // 6 * 6 for node in range(24)}
    edges = {
        (a, b): 9 for a, b in combinations(expected, 2) if expected[a] == expected[b]
    }
    edges |= {(0, 7): 1, (8, 13): 2, (14, 23): 1}
    communities_df = detect_communities(
        create_edges_df(spark, edges, "a", "b", "weight")
    )
    assert dict(communities_df.collect()) == expected


def test_graph_operators_accept_an_empty_graph(spark):
    empty_df = create_edges_df(spark, {}, "source", "target", "weight")
    assert pagerank(empty_df).count() == 0
    assert shortest_paths(empty_df.toDF("source", "target", "cost")).count() == 0
    assert detect_communities(empty_df.toDF("a", "b", "weight")).count() == 0
    assert connected_components(empty_df.toDF("a", "b", "weight")).count() == 0


def run_kmeans(spark, points, k, **options):
    vectors_df = create_df_from_tuples(
        spark, points, x="double", y="double"
    ).selectExpr("array(x, y) AS v")
    return kmeans(vectors_df, "v", k, **options).collect()


def test_kmeans_finds_global_optimum_for_small_input(spark):
    points = np.random.default_rng(3).normal(size=(9, 2))

    def compute_inertia(labels):
        clusters = [points[np.array(labels) == label] for label in set(labels)]
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assignments = run_kmeans(spark, points.tolist(), 3)
    min_inertia = min(map(compute_inertia, product(range(3), repeat=len(points))))
    assert sum(row.distance**2 for row in assignments) == pytest.approx(min_inertia)


def test_kmeans_converges_from_single_initialization(spark):
    points = np.random.default_rng(0).normal(size=(60, 2))
    assignments = run_kmeans(spark, points.tolist(), 3, starts=1)
    centroids = [
        np.mean([row.v for row in assignments if row.cluster == c], axis=0)
        for c in range(3)
    ]
    for row in assignments:
        distances = np.linalg.norm(np.array(row.v) - centroids, axis=1)
        assert row.distance == pytest.approx(distances[row.cluster]) == distances.min()


def test_kmeans_cluster_count_does_not_exceed_distinct_points(spark):
    assignments = run_kmeans(spark, [(0.1, 0.7)] * 3 + [(1.0, 0.0)], 4)
    assert len({row.cluster for row in assignments}) == 2
    assert run_kmeans(spark, [], 4) == []


def test_effects_are_additive_and_zero_for_unseen_groups(spark):
    columns = {"a": "bigint", "b": "bigint", "y": "double"}
    train_rows = [
        (a, b, 10 + x + y)
        for a, x in ((1, 3), (None, -3))
        for b, y in ((1, 1), (2, -1))
    ]
    stages = [Stage(["a"], ["y"], prior=1e-12), Stage(["b"], ["y"], prior=2)]
    model = EffectsModel.fit(
        create_df_from_tuples(spark, [*train_rows, (1, 1, None)], **columns), stages
    )
    test_df = create_df_from_tuples(
        spark, [(1, 1, None), (None, 2, None), (9, 1, None), (9, 9, None)], **columns
    )
    assert_same_rows(
        rows(model.predict(test_df), "a", "b", "expected_y"),
        [(1, 1, 13.5), (None, 2, 6.5), (9, 1, 10.5), (9, 9, 10.0)],
    )


def test_cut_lineage_keeps_planning_fast_for_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(25):
        df = frames.cut_lineage(df.join(df, "id").join(df, "id"))
    assert rows(df) == [(0,), (1,), (2,)]


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert frames.run_concurrently(spark, [spark.range(3).count, lambda: "done"]) == [
        3,
        "done",
    ]
    with pytest.raises(ZeroDivisionError):
        frames.run_concurrently(spark, [lambda: 1 / 0])
