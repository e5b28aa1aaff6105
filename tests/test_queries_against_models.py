"""Compare the predefined graph and route queries with pure-Python reference models at the smallest scale factors."""

import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pyarrow.parquet as pq
import pytest

from tallypath.functions.itineraries import ALPHABET
from tallypath.plans import graph, routes
from tests import models
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def given(data_dir):
    return lambda name: [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


@pytest.fixture(scope="module")
def roads(given):
    return [edge for edge in given("graph_edges") if None not in edge and edge[2] >= 0]


@pytest.fixture(scope="module")
def every_path(roads):
    return {
        source: models.shortest_paths(roads, source)
        for source in models.vertices(roads)
    }


@pytest.fixture(scope="module")
def places(given):
    coords = {city: (x, y) for city, x, y in given("cities")}
    return {city: coords[city] for city in ALPHABET}


@pytest.fixture(scope="module")
def valid_tours(given):
    return {
        tour_id: tour
        for tour_id, tour, _ in sorted(given("tours"))
        if sorted(tour or "") == sorted(ALPHABET)
    }


@pytest.fixture(scope="module")
def unmutated_history(valid_tours, places):
    history = [list(valid_tours.values())]
    for _ in range(9):
        history.append(models.breed(history[-1], places))
    return history


def test_shortest_distances_resume(spark, data_dir, every_path):
    actual = collect_sorted(graph.shortest_distances_resume(spark, data_dir))
    assert [row[::2] for row in actual] == [
        (v, every_path["0"].get(v, [None])[0]) for v in sorted(every_path)
    ]
    assert all(saved is None or saved >= final for _, saved, final in actual)
    assert any(saved != final for _, saved, final in actual)


def test_request_paths(spark, data_dir, given, every_path):
    paths = {
        request_id: every_path.get(src, {}).get(dst)
        for request_id, src, dst, _ in given("path_requests")
    }
    expected = sorted(
        (request_id, path[0], list(path[2][::-1]))
        for request_id, path in paths.items()
        if path
    )
    assert collect_sorted(graph.request_paths(spark, data_dir)) == expected


def test_strong_and_weak_components(spark, data_dir, roads):
    assert collect_sorted(
        graph.strong_components(spark, data_dir)
    ) == models.strongly_connected_components(roads)
    undirected = roads + [(dst, src, weight) for src, dst, weight in roads]
    assert collect_sorted(
        graph.weak_components(spark, data_dir)
    ) == models.strongly_connected_components(undirected)


def test_negative_cycle_starts(spark, data_dir):
    edges = collect_sorted(graph.load_raw_edges(spark, data_dir))
    expected = [
        (vertex,)
        for vertex in sorted(models.vertices(edges))
        if models.has_reachable_negative_cycle(edges, vertex)
    ]
    assert collect_sorted(graph.negative_cycle_starts(spark, data_dir)) == expected


def test_approx_mean_distance_is_within_tolerance(spark, data_dir, every_path):
    within_tolerance = []
    for vertex, estimate in graph.approx_mean_distance(spark, data_dir).collect():
        distances = [
            paths[vertex][0]
            for source, paths in every_path.items()
            if source != vertex and vertex in paths
        ]
        assert distances or estimate is None
        if 2 * len(distances) >= len(every_path) - 1:
            within_tolerance.append(
                estimate == pytest.approx(statistics.mean(distances), rel=0.15)
            )
    assert statistics.mean(within_tolerance) >= 0.95


def test_approx_betweenness_top_k_recall(spark, data_root):
    exact = models.brandes_betweenness(
        collect_sorted(graph.load_road_edges(spark, f"{data_root}/sf0.01"))
    )
    estimated = Counter(
        {
            row[0]: row[1]
            for row in graph.approx_betweenness(spark, f"{data_root}/sf0.01").collect()
        }
    )
    for k in (10, 100):
        assert (
            len(
                dict(exact.most_common(k)).keys()
                & dict(estimated.most_common(k)).keys()
            )
            >= 0.8 * k
        )


def test_evolve_resume(spark, data_dir, unmutated_history, places):
    expected = [
        (tour_id, tour, models.route_length(tour, places))
        for tour_id, tour in enumerate(unmutated_history[6])
    ]
    assert collect_sorted(routes.evolve_resume(spark, data_dir)) == expected


def test_mutation_rate_sweep(spark, data_dir, unmutated_history, places):
    report = collect_sorted(routes.mutation_rate_sweep(spark, data_dir))
    assert [row[:2] for row in report] == [
        (rate, generation) for rate in (0, 5, 50) for generation in range(10)
    ]
    for row, tours in zip(report, unmutated_history):
        lengths = [models.route_length(tour, places) for tour in tours]
        assert row[2:] == (
            len(tours),
            len(set(tours)),
            min(lengths),
            pytest.approx(statistics.mean(lengths), 1e-12),
        )


def test_island_evolution(spark, data_dir, valid_tours, places):
    islands = {
        island: [tour for tour_id, tour in valid_tours.items() if tour_id % 8 == island]
        for island in range(8)
    }
    assert collect_sorted(
        routes.island_evolution(spark, data_dir)
    ) == models.best_tours_per_island(islands, places, 9, 3)


def test_parent_count_sweep(spark, data_dir, valid_tours, places):
    expected = []
    for percent in (25, 50, 75):
        tours, size = list(valid_tours.values()), len(valid_tours)
        for generation in range(10):
            lengths = [models.route_length(tour, places) for tour in tours]
            stats = (len(set(tours)), pytest.approx(statistics.mean(lengths), 1e-12))
            best = (tours[lengths.index(min(lengths))], min(lengths))
            expected.append(
                (percent, generation, 2 * (size * percent // 200), size, *stats, *best)
            )
            tours = models.breed(tours, places, percent)
    assert collect_sorted(routes.parent_count_sweep(spark, data_dir)) == expected


@pytest.fixture(scope="module")
def distance(every_path):
    return lambda src, dst: every_path.get(src, {}).get(dst, [None])[0]


def test_road_route_plan(spark, data_dir, every_path, distance):
    legs = collect_sorted(routes.road_route_plan(spark, data_dir))
    order = [legs[0][1], *(leg[2] for leg in legs)]
    assert sorted(order) == sorted(graph.DEPOTS)
    assert legs == [
        (n, a, b, distance(a, b), [*every_path[a][b][2][::-1]])
        for n, (a, b) in enumerate(pairwise(order))
    ]
    for depot in order:
        remaining = [other for other in order if other != depot]
        candidates = (
            [*remaining[:i], depot, *remaining[i:]] for i in range(len(order))
        )
        assert min(
            sum(distance(*leg) for leg in pairwise(route)) for route in candidates
        ) == sum(leg[3] for leg in legs)


def test_single_source_queries_from_main_depot(
    spark, data_dir, roads, every_path, distance
):
    hops = models.distances([(src, dst, 1) for src, dst, _ in roads], "0")
    assert collect_sorted(graph.hop_counts(spark, data_dir)) == [
        (v, hops.get(v)) for v in sorted(every_path)
    ]
    tree = [
        (v, cost, num_edges, (*path, None)[1])
        for v, (cost, num_edges, path) in sorted(every_path["0"].items())
    ]
    assert collect_sorted(graph.shortest_path_tree(spark, data_dir)) == tree
    trips = [(v, distance("0", v), distance(v, "0")) for v in sorted(every_path)]
    expected = [(*trip, None if None in trip else trip[1] + trip[2]) for trip in trips]
    assert collect_sorted(graph.round_trip_distances(spark, data_dir)) == expected
    after_closure = {
        closed: models.distances([edge for edge in roads if closed not in edge], "0")
        for closed in "123"
    }
    cases = [
        (closed, v, distance("0", v), dists.get(v))
        for closed, dists in after_closure.items()
        for v in sorted(every_path)
    ]
    changed = [case for case in cases if case[0] != case[1] and case[2] != case[3]]
    assert collect_sorted(graph.closure_impact(spark, data_dir)) == changed


def test_multi_source_queries_from_all_depots(
    spark, data_dir, every_path, distance, valid_tours
):
    depot_costs = {
        v: [
            (distance(str(n), v), n)
            for n in range(36)
            if distance(str(n), v) is not None
        ]
        for v in every_path
    }
    nearest = [
        (v, str(min(pairs)[1]), min(pairs)[0]) if pairs else (v, None, None)
        for v, pairs in sorted(depot_costs.items())
    ]
    assert collect_sorted(graph.nearest_depot(spark, data_dir)) == nearest
    within_radius = {
        v: [(cost, n) for cost, n in pairs if cost <= 120]
        for v, pairs in depot_costs.items()
    }
    areas = sorted(
        (str(n), v, cost, len(pairs))
        for v, pairs in within_radius.items()
        for cost, n in pairs
    )
    assert collect_sorted(graph.service_areas(spark, data_dir)) == areas
    city_to_depot = {city: str(index) for index, city in enumerate(ALPHABET)}
    leg_costs = {
        n: [distance(city_to_depot[a], city_to_depot[b]) for a, b in pairwise(tour)]
        for n, tour in valid_tours.items()
    }
    lengths = [
        (n, None if None in costs else sum(costs), costs.count(None))
        for n, costs in leg_costs.items()
    ]
    assert collect_sorted(routes.network_tour_lengths(spark, data_dir)) == lengths


def test_request_distances_and_edge_loads(spark, data_dir, given, every_path, distance):
    expected_distances = []
    sources_by_edge = defaultdict(list)
    for request_id, src, dst in sorted(
        {request[:3] for request in given("path_requests")}
    ):
        cost = distance(src, dst)
        is_known = src in every_path and dst in every_path
        expected_distances.append(
            (
                request_id,
                "ok" if cost is not None else "unreachable" if is_known else "unknown",
                cost,
            )
        )
        for edge in pairwise(every_path[src][dst][2][::-1] if cost is not None else ()):
            sources_by_edge[edge].append(src)
    assert (
        collect_sorted(graph.request_distances(spark, data_dir)) == expected_distances
    )
    expected_loads = [
        (*edge, len(sources), len(set(sources)))
        for edge, sources in sorted(sources_by_edge.items())
    ]
    assert collect_sorted(graph.edge_loads(spark, data_dir)) == expected_loads


def test_vertex_degrees_and_approx_stop_distances(
    spark, data_dir, given, roads, every_path, distance
):
    adjacency = {
        v: ([b for a, b, _ in roads if a == v], [a for a, b, _ in roads if b == v])
        for v in sorted(every_path)
    }
    assert collect_sorted(graph.vertex_degrees(spark, data_dir)) == [
        (v, len(succ), len(pred), len({*succ} - {v}), len({*pred} - {v}), succ.count(v))
        for v, (succ, pred) in adjacency.items()
    ]
    vertex_by_stop = {stop[:2]: stop[4] for stop in given("route_stops")}
    for route_id, src_stop, dst_stop, estimate in graph.approx_stop_distances(
        spark, data_dir
    ).collect():
        src, dst = (
            vertex_by_stop[route_id, src_stop],
            vertex_by_stop[route_id, dst_stop],
        )
        trips = [
            (distance(src, depot), distance(depot, dst)) for depot in "01234567"
        ] + [(0, 0)] * (src == dst)
        assert estimate == min(
            (sum(trip) for trip in trips if None not in trip), default=None
        )


def test_tour_reports(spark, data_dir, valid_tours, places):
    ranked = sorted(
        (models.route_length(tour, places), tour_id, tour)
        for tour_id, tour in valid_tours.items()
    )
    assert collect_sorted(routes.best_tour(spark, data_dir)) == [
        (*ranked[0][1:], ranked[0][0])
    ]
    duplicate_groups = defaultdict(list)
    leg_counts = Counter()
    legs = []
    for rank, (length, tour_id, tour) in enumerate(ranked):
        duplicate_groups[min(tour, tour[::-1])].append((tour_id, tour, length))
        city_pairs = list(pairwise(map(ALPHABET.index, tour)))
        leg_counts.update(
            (*sorted(leg), rank < len(ranked) // 4 * 2) for leg in city_pairs
        )
        leg_lengths = [models.route_length(leg, places) for leg in pairwise(tour)]
        legs += [
            (tour_id, i, *city_pairs[i], leg_lengths[i], total)
            for i, total in enumerate(accumulate(leg_lengths))
        ]
    best = [
        (rank, *duplicates[0], len(duplicates))
        for rank, duplicates in enumerate(duplicate_groups.values())
    ]
    assert collect_sorted(routes.best_tours(spark, data_dir)) == best[:100]
    assert collect_sorted(routes.tour_legs(spark, data_dir)) == sorted(legs)
    frequencies = [
        (a, b, leg_counts[a, b, True], leg_counts[a, b, False])
        for a, b in combinations(range(36), 2)
    ]
    assert collect_sorted(routes.leg_frequencies(spark, data_dir)) == frequencies
