"""Tests for the zone network reports against brute-force results computed from trip records."""

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.support import assert_same_rows, rows
from tripmart.analytics import queries
from tripmart.schema import DROPOFF, PICKUP
from tripmart.sources.datasets import valid_trips, zone_lookup


def route_times(spark, data_dir):
    trips_df = valid_trips(spark, data_dir).select(
        "pulocationid", "dolocationid", PICKUP, DROPOFF
    )
    durations = defaultdict(list)
    for origin, destination, pickup, dropoff in trips_df.dropna().collect():
        durations[origin, destination].append(
            (dropoff - pickup) // dt.timedelta(seconds=1)
        )
    return durations


def test_flow_rank(spark, odd_folder):
    edges = {
        route: len(durations)
        for route, durations in route_times(spark, odd_folder).items()
    }
    ranks_df = queries.zone_flow_rank(spark, odd_folder)
    assert_same_rows(rows(ranks_df), brute_force.pagerank(edges).items())


def test_fastest_paths(spark, odd_folder):
    edge_costs = {
        route: statistics.median_low(durations)
        for route, durations in route_times(spark, odd_folder).items()
        if len(durations) >= 3 and route[0] != route[1]
    }
    paths = brute_force.shortest_paths(edge_costs)
    expected = [
        (*pair, *shortest, edge_costs.get(pair)) for pair, shortest in paths.items()
    ]
    assert_same_rows(rows(queries.fastest_zone_paths(spark, odd_folder)), expected)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_zone_community_modularity_is_at_least_borough_modularity(
    spark, data_root, size
):
    data_dir = str(data_root / size)
    edges = {
        r: len(durations)
        for r, durations in route_times(spark, data_dir).items()
        if r[0] != r[1]
    }
    assignments = queries.zone_communities(spark, data_dir).collect()

    weighted_degrees = Counter()
    for route, trip_count in edges.items():
        weighted_degrees.update(dict.fromkeys(route, trip_count))
    assert {row.location_id: row.trip_ends for row in assignments} == weighted_degrees
    communities = {row.location_id: row.community_id for row in assignments}
    assert all(
        label <= zone and communities[label] == label
        for zone, label in communities.items()
    )

    boroughs = defaultdict(
        lambda: None, rows(zone_lookup(spark, data_dir), "locationid", "borough")
    )
    assert brute_force.modularity(edges, communities) >= brute_force.modularity(
        edges, boroughs
    )
