"""Tests for searches with multiple sources or weight columns on graphs whose paths have hundreds of edges."""

import random

from tallypath.operators.graph import components, distances, network, updates
from tallypath.operators.graph.ancestors import paths_from_roots
from tallypath.operators.graph.network import Network
from tallypath.operators.graph.regional import RegionalGraph
from tests import models
from tests.support import counting_shuffles, collect_sorted
from tests.test_graph import EDGES_SCHEMA, make_edge_case_graph

NUM_RUNGS = 2000


def make_ladder_graph():
    """Build a ladder graph: two opposite directed paths joined by bidirectional rungs, plus one sink vertex."""
    rng = random.Random(NUM_RUNGS)
    rails = [
        edge
        for i in range(NUM_RUNGS - 1)
        for edge in ((f"a{i}", f"a{i + 1}"), (f"b{i + 1}", f"b{i}"))
    ]
    rungs = [
        edge
        for i in range(NUM_RUNGS)
        for edge in ((f"a{i}", f"b{i}"), (f"b{i}", f"a{i}"))
    ]
    return [(*edge, rng.randrange(9)) for edge in [*rails, *rungs, ("a700", "end")]]


def test_searches_with_different_weight_columns_share_arbitrary_regions(
    table, monkeypatch
):
    monkeypatch.setattr(network, "MIN_HUB_EDGES", 3)
    monkeypatch.setattr(network, "LANES_PER_PARTITION", 20)
    edges = [
        (*edge, None if i % 3 == 0 else i % 5)
        for i, edge in enumerate(make_edge_case_graph(6))
    ]
    graph = Network(table(edges, f"{EDGES_SCHEMA}, toll bigint"))
    regional_graph = RegionalGraph(
        graph, graph.vertices.selectExpr("vertex", "xxhash64(vertex) AS place"), 4
    )
    seeds = graph.seeds({"near": "0", "cheap": "0", "apart": "i"}).selectExpr(
        "*", "true AS active"
    )
    result_df = regional_graph.finish(
        seeds, {"near": "weight", "cheap": "toll", "apart": "weight"}
    )
    road_edges = [edge[:3] for edge in edges]
    toll_edges = [(src, dst, toll) for src, dst, _, toll in edges if toll is not None]
    expected = [
        models.distances(road_edges, "0"),
        models.distances(toll_edges, "0"),
        models.distances(road_edges, "i"),
    ]
    assert collect_sorted(result_df) == [
        (v, *(costs.get(v) for costs in expected))
        for v in sorted(set().union(*expected))
    ]


def test_round_trips_need_far_fewer_shuffles_than_hops(spark, table):
    edges = make_ladder_graph()
    outbound = models.dijkstra(edges, "a0")
    inbound = models.dijkstra([(dst, src, weight) for src, dst, weight in edges], "a0")
    with counting_shuffles(spark) as shuffle_count:
        actual = distances.round_trip_distances(
            table(edges, EDGES_SCHEMA), "a0"
        ).collect()
    assert {row.vertex: row[1:3] for row in actual} == {
        vertex: (best[0], inbound.get(vertex, [None])[0])
        for vertex, best in outbound.items()
    }
    assert shuffle_count[0] < NUM_RUNGS / 10


def test_large_service_areas_respect_cost_budget(spark, table):
    edges = make_ladder_graph()
    depots = ["a0", "a900", "end", "nowhere"]
    budget = 4000
    reachable = [
        (depot, *entry)
        for depot in depots[:3]
        for entry in models.dijkstra(edges, depot).items()
    ]
    with counting_shuffles(spark) as shuffle_count:
        actual = collect_sorted(
            distances.service_areas(table(edges, EDGES_SCHEMA), depots, budget)
        )
    assert [row[:3] for row in actual] == sorted(
        (depot, v, cost) for depot, v, (cost, _) in reachable if cost <= budget
    )
    assert {row[3] for row in actual} == {1, 2, 3}
    assert (
        shuffle_count[0]
        < max(hops for _, _, (cost, hops) in reachable if cost <= budget) / 5
    )


def test_strong_components_of_ladder_with_one_edge_removed(spark, table):
    edges = [edge for edge in make_ladder_graph() if edge[:2] != ("b1990", "b1989")]
    with counting_shuffles(spark) as shuffle_count:
        actual = collect_sorted(
            components.strong_components(table(edges, EDGES_SCHEMA))
        )
    sccs = [
        [f"{rail}{i}" for rail in "ab" for i in rungs]
        for rungs in (range(1990), range(1990, NUM_RUNGS))
    ]
    assert actual == sorted(
        (vertex, scc[0], len(scc)) for scc in [*sccs, ["end"]] for vertex in scc
    )
    assert shuffle_count[0] < NUM_RUNGS / 10


def test_edge_update_near_source_propagates_to_distant_vertices(spark, table):
    edges = make_ladder_graph()
    old_weights = {(src, dst): weight for src, dst, weight in edges}
    edge_updates = {("a3", "a4"): 500, ("a700", "end"): None, ("a1500", "a1600"): 1}
    new_edges = [
        (*edge, weight)
        for edge, weight in (old_weights | edge_updates).items()
        if weight is not None
    ]
    old_distances = [
        (vertex, cost) for vertex, (cost, _) in models.dijkstra(edges, "a0").items()
    ]
    changes_df = table(
        [
            (*edge, weight, old_weights.get(edge))
            for edge, weight in edge_updates.items()
        ],
        f"{EDGES_SCHEMA}, old_weight bigint",
    )
    with counting_shuffles(spark) as shuffle_count:
        stored_df = table(old_distances, "vertex string, distance bigint")
        actual = collect_sorted(
            updates.repair_distances(
                stored_df, table(new_edges, EDGES_SCHEMA), changes_df, "a0"
            )
        )
    assert actual == sorted(
        (vertex, cost) for vertex, (cost, _) in models.dijkstra(new_edges, "a0").items()
    )
    assert shuffle_count[0] < NUM_RUNGS / 10


def test_paths_from_roots_match_reference_paths(table, no_broadcast):
    rng, paths = random.Random(3), {}
    for tree in (0, 1):
        paths[tree, "0"] = ["0"]
        for i in range(1, 25):
            paths[tree, str(i)] = [
                *paths[tree, str(rng.randrange(max(0, i - 3), i))],
                str(i),
            ]
    rows = [(*key, len(path) - 1, [None, *path][-2]) for key, path in paths.items()]
    trees = table(rows, "tree int, vertex string, hops int, predecessor string")
    targets = table([*paths, (0, "7"), (0, None), (2, "0")], "tree int, vertex string")
    assert collect_sorted(paths_from_roots(trees, targets, ["tree"])) == sorted(
        (*key, path) for key, path in paths.items()
    )
    assert paths_from_roots(trees, targets.limit(0), ["tree"]).collect() == []
