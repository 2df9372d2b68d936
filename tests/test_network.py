"""Test the graph reports against in-memory reference implementations."""

from collections import Counter
from math import ceil

import pytest

from spanledger.functions.times import MICROSECOND
from spanledger.operators.graph import (
    connected_components,
    distinct_nodes,
    shortest_paths,
)
from spanledger.operators.page_rank import page_rank
from spanledger.queries.reports import hub_travel_times, station_flow_rank
from tests import brute_force
from tests.support import collect_multiset, connect_duckdb, create_df, rows_of


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_routed_trips(folder):
    sql = """
        SELECT DISTINCT trip_id, start_station_id, stop_station_id, start_timestamp, stop_timestamp
        FROM bike_trips WHERE start_station_id IS NOT NULL AND stop_station_id IS NOT NULL"""
    return [row[1:] for row in connect_duckdb(folder).sql(sql).fetchall()]


def test_flow_rank_matches_stationary_distribution(spark, folder):
    routes = [trip[:2] for trip in query_routed_trips(folder)]
    arrivals = Counter(target for _, target in routes)
    ranked = rows_of(station_flow_rank(spark, folder))
    assert {station: score for station, score, _ in ranked} == pytest.approx(
        brute_force.page_rank(routes), rel=1e-8
    )
    assert all(trips_in == arrivals[station] for station, _, trips_in in ranked)


@pytest.mark.parametrize(
    "routes",
    [[(1, 1)], [(1, 2), (2, 3)], [(0, 1), (1, 2), (2, 1), (2, 1), (5, 6), (5, 0)]],
    ids=["loop", "dead end", "trap"],
)
def test_page_rank_on_degenerate_graphs(spark, routes):
    rows = [(*route, weight) for route, weight in Counter(routes).items()]
    scores_df = page_rank(
        create_df(spark, rows, "source bigint, target bigint, weight bigint")
    )
    assert dict(rows_of(scores_df)) == pytest.approx(
        brute_force.page_rank(routes), rel=1e-8
    )


def test_travel_times_match_dijkstra(spark, folder):
    edges = [
        (source, target, (stop - start) // MICROSECOND)
        for source, target, start, stop in query_routed_trips(folder)
        if source != target and start and stop and start < stop
    ]
    stations = {station for edge in edges for station in edge[:2]}
    departures = Counter(edge[0] for edge in edges)
    hubs = sorted(stations, key=lambda station: (-departures[station], station))[
        : ceil(len(stations) / 100)
    ]
    distances = {
        node: (micros / 1e6, hops)
        for node, (micros, hops) in brute_force.shortest_paths(edges, hubs).items()
    }
    expected = [
        (station, station in hubs, *distances.get(station, (None, None)))
        for station in stations
    ]
    assert collect_multiset(hub_travel_times(spark, folder)) == Counter(expected)


def test_shortest_paths_break_cost_ties_by_fewest_hops(spark, as_if_huge):
    edges = [
        (0, 1, 1),
        (1, 2, 1),
        (2, 3, 1),
        (0, 2, 2),
        (0, 3, 9),
        (9, 0, 1),
        (0, 4, 1),
        (4, 0, 1),
    ]
    paths_df = shortest_paths(
        create_df(spark, edges, "source bigint, target bigint, cost bigint"),
        create_df(spark, [(0,)], "node bigint"),
    )
    assert sorted(rows_of(paths_df)) == [
        (0, 0, 0),
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 2),
        (4, 1, 1),
    ]


def test_long_chain_is_one_connected_component(spark):
    edges_df = spark.range(5, 3005).selectExpr("id AS source", "id + 1 AS target")
    assert collect_multiset(
        connected_components(distinct_nodes(edges_df), edges_df).drop("node")
    ) == {(5, 3001): 3001}
