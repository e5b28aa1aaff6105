"""Test graph operators against brute-force reference implementations. The malformed lines are synthetic."""

import random
import statistics
from datetime import UTC, datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallypath.jobs import graph as jobs
from tallypath.operators.graph import components, cycles, distances, network
from tallypath.operators.graph.network import Network
from tallypath.plans import graph as queries
from tallypath.sources import adjacency_files
from tests import models
from tests.support import sort_rows, collect_sorted, write_files

EDGES_SCHEMA = "src string, dst string, weight bigint"
# Covers parallel edges, a self-loop, a cycle, a zero weight, a trailing ';', a vertex with no adjacency line
# and an unreachable vertex.
SMALL_GRAPH = "a=b,4;c,1;b,7\nb=d,1;b,2\nc=b,2;d,5;\nd=e,0;a,3\nz=a,1\n"


def make_edge_case_graph(seed, size=40):
    """Build a graph with a hub, ties, zero-weight cycles, near-identical IDs, huge weights and a disconnected component."""
    rng = random.Random(seed)
    vertices = [*map(str, range(size - 3)), "01", "1 ", ""]
    edges = [
        (rng.choice(vertices), rng.choice(vertices), rng.randrange(4))
        for _ in range(2 * size)
    ]
    edges += [("0", vertex, 5) for vertex in rng.sample(vertices, size * 3 // 4)]
    return [
        *edges,
        *edges[:3],
        ("1", "far", 2**31 - 1),
        ("far", "farther", 2**31 - 1),
        ("i", "j", 0),
        ("j", "i", 0),
    ]


def make_grid_graph(side):
    rng = random.Random(side)
    pairs = [
        ((x, y), (x + dx, y + dy))
        for x in range(side)
        for y in range(side)
        for dx, dy in ((0, 1), (1, 0))
    ]
    return [
        (str(a), str(b), rng.randrange(5, 15))
        for pair in pairs
        for a, b in (pair, pair[::-1])
    ]


@pytest.fixture
def split_hubs(monkeypatch):
    """Force hub splitting on the small test graphs."""
    monkeypatch.setattr(network, "MIN_HUB_EDGES", 3)
    monkeypatch.setattr(network, "LANES_PER_PARTITION", 20)


@pytest.mark.parametrize(
    ("text", "start", "end", "expected"),
    [
        (SMALL_GRAPH, "a", "e", [("a", "e", 4)]),
        (SMALL_GRAPH, "a", "z", [("a", "z", None)]),
        (SMALL_GRAPH, "q", "a", [("q", "a", None)]),
        (SMALL_GRAPH, "q", "q", []),
        ("a=b,2;c,5\n\nv=\nc=b,-4\nx=x,-1", "a", "b", [("a", "b", 1)]),
    ],
)
def test_shortest_distance_from_file(spark, tmp_path, text, start, end, expected):
    write_files(tmp_path, {"graph.txt": text})
    assert (
        collect_sorted(
            jobs.shortest_distance_from_file(spark, f"{tmp_path}/graph.txt", start, end)
        )
        == expected
    )


def test_malformed_lines_fail_or_are_quarantined(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"graph.txt": "a=b,1\na=b,0;c,x\n"})
    with pytest.raises(ValueError, match="a=b,0;c,x"):
        jobs.shortest_distance_from_file(spark, input_dir, "a", "b")
    assert collect_sorted(
        jobs.shortest_distance_from_file(spark, input_dir, "a", "b", f"{tmp_path}/bad")
    ) == [("a", "b", 1)]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/bad")) == [
        ("", "graph.txt", "a=b,0;c,x")
    ]


def test_parsing_is_strict_about_weights_only(spark, table, tmp_path):
    valid = ["=,+1;;b=c,-2147483648,x,;", " a=b ,0000000000007"]
    skipped = [None, "", " \t\x0b", "a=", "a=;;"]
    malformed = [
        "a",
        ";",
        "b,1",
        "a=b",
        "a= ",
        "a=b,",
        "a=b, 1",
        "a=b,1.0",
        "a=b,2147483648",
        "a=b,١",
        "a=b,1 ",
        " ",
    ]
    lines_df = table(list(enumerate(valid + skipped + malformed)), "adjacency_lines")
    parsed = collect_sorted(
        jobs.load_adjacency(lines_df, f"{tmp_path}/edges", f"{tmp_path}/bad")
    )
    expected_edges = [
        (0, 0, "", "", 1),
        (0, 1, "", "b=c", -(2**31)),
        (1, 0, " a", "b ", 7),
    ]
    expected_quarantined = list(enumerate(malformed, start=len(valid + skipped)))
    assert parsed == [(*edge, False) for edge in expected_edges] + [
        (n, 0, None, None, None, True) for n, _ in expected_quarantined
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/edges")) == expected_edges
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/bad")) == expected_quarantined


@pytest.mark.parametrize("neighbours_per_line", [None, 4])
def test_export_round_trip_keeps_minimum_weight_edges(
    spark, table, tmp_path, neighbours_per_line
):
    invalid_edges = [
        (None, "a", 1),
        ("a", "b", None),
        ("a", "b", -1),
        ("a=", "b", 1),
        ("a", "b\n", 1),
    ]
    edges_df = table(make_edge_case_graph(1) + invalid_edges, "graph_edges")
    jobs.export_adjacency(
        edges_df, f"{tmp_path}/out", f"{tmp_path}/bad", neighbours_per_line
    )
    reloaded_df = adjacency_files.select_valid_edges(
        adjacency_files.read_adjacency(spark, f"{tmp_path}/out")
    )
    assert collect_sorted(reloaded_df) == sorted(
        models.apply_edge_updates(make_edge_case_graph(1), [])
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/bad").drop("reason")
    ) == sort_rows(invalid_edges)


def test_each_step_reactivates_only_improved_vertices(table):
    lines_df = table(list(enumerate(SMALL_GRAPH.splitlines())), "adjacency_lines")
    edges_df = adjacency_files.select_valid_edges(
        adjacency_files.parse_adjacency(lines_df)
    )
    state = collect_sorted(distances.hop_limited_distances(edges_df, "a", 3))
    assert [row[1] for row in state] == [0, 3, 1, 4, 5, None]
    assert [row[0] for row in state if row[2]] == ["d", "e"]


def test_hub_edges_are_spread_across_partitions(spark):
    edges_df = spark.range(40_000).selectExpr(
        "string(if(id % 4 > 0, 0, id)) AS src", "string(id) AS dst", "1 AS weight"
    )
    skewed_network = Network(edges_df)
    partition_sizes = [
        row[1]
        for row in skewed_network._arcs.filter("is_edge")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 25_000


def test_shortest_distances_with_negative_weights_and_split_hubs(table, split_hubs):
    potentials = {
        vertex: random.Random(vertex).randrange(20)
        for vertex in models.vertices(make_edge_case_graph(2))
    }
    edges = [
        (src, dst, weight + potentials[src] - potentials[dst])
        for src, dst, weight in make_edge_case_graph(2)
    ]
    expected = models.distances(edges, "0")
    result_df = distances.shortest_distances(table(edges, EDGES_SCHEMA), "0")
    assert dict(result_df.collect()) == {v: expected.get(v) for v in potentials}


def test_long_negative_chain_is_not_reported_as_negative_cycle(table):
    chain = [(str(n), str(n + 1), -1) for n in range(35)] + [("3", "2", 1)]
    assert collect_sorted(
        distances.shortest_distance(table(chain, EDGES_SCHEMA), "0", "35")
    ) == [("0", "35", -35)]


def test_reachable_negative_cycle_fails_fast(spark, table):
    star_df = spark.range(5000).selectExpr("'c'", "string(id)", "1L")
    edges_df = table(
        [("a", "b", 9), ("b", "c", 1), ("c", "b", -2)], EDGES_SCHEMA
    ).union(star_df)
    with pytest.raises(cycles.NegativeCycleError, match="through vertex 'b'"):
        distances.shortest_distances(edges_df, "a")


def test_finds_vertices_reaching_negative_cycles(table, split_hubs):
    negative_cycle = [
        (f"r{n}", f"r{(n + 1) % 9}", -9 if n == 4 else 1) for n in range(9)
    ]
    extra_edges = [
        ("loop", "loop", -1),
        ("loop", "r0", -50),
        ("7", "r2", 99),
        ("r1", "exit", -5),
        ("exit", "z1", -1),
    ]
    two_vertex_cycles = [
        ("z1", "z2", -3),
        ("z2", "z1", 3),
        ("p", "q", 5),
        ("p", "q", -2),
        ("q", "p", 1),
    ]
    edges = [
        *make_edge_case_graph(3),
        *negative_cycle,
        *extra_edges,
        *two_vertex_cycles,
    ]
    expected = sorted(
        (vertex,)
        for vertex in models.vertices(edges)
        if models.has_reachable_negative_cycle(edges, vertex)
    )
    assert (
        collect_sorted(
            cycles.find_vertices_reaching_negative_cycles(table(edges, EDGES_SCHEMA))
        )
        == expected
    )


def test_interrupted_search_resumes_from_last_complete_checkpoint(
    spark, table, tmp_path, split_hubs
):
    # The chain is sized so that the search reaches the hub just as the first checkpoint is written.
    edges = [
        *make_edge_case_graph(4),
        *((a, b, 1) for a, b in pairwise(["s", "t", "u", "v", "w", "0"])),
    ]
    assert not jobs.ResumableSearch(spark, str(tmp_path)).run(
        table(edges, EDGES_SCHEMA), "s", max_saves=1
    )
    write_files(
        tmp_path, {"progress/v000000000001-full-crashed/part-0.parquet": "cut off"}
    )
    resumed = jobs.ResumableSearch(spark, str(tmp_path))
    assert resumed.run(table(edges, EDGES_SCHEMA), "s")
    expected = models.distances(edges, "s")
    assert dict(resumed.distances.read().collect()) == {
        v: expected.get(v) for v in models.vertices(edges)
    }
    with pytest.raises(ValueError, match="another source"):
        resumed.run(table(edges, EDGES_SCHEMA), "t")


def test_searches_at_hot_vertex_are_spread_across_partitions(
    table, split_hubs, monkeypatch
):
    monkeypatch.setattr(network, "MIN_CROWD", 10)
    edges = [
        *((f"s{n}", "gate", n) for n in range(60)),
        *(("gate", f"e{n}", n) for n in range(5)),
        ("e0", "e4", 1),
    ]
    road_network = Network(table(edges, EDGES_SCHEMA))
    seeds_df = table(
        [(n, f"s{n}", 0) for n in range(60)],
        "search int, vertex string, distance bigint",
    )
    frontier_df = seeds_df.selectExpr("search", "'gate' AS vertex", "true AS active")
    messages_df = road_network._join_in_lanes(
        frontier_df,
        road_network._crowded_vertices(frontier_df, 0),
        ["search"],
        F.expr("tail = vertex"),
    )
    partition_sizes = [
        row[1] for row in messages_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.8 * sum(partition_sizes)
    expected = [
        (n, *entry)
        for n in range(60)
        for entry in models.distances(edges, f"s{n}").items()
    ]
    assert collect_sorted(
        road_network.search(seeds_df, distances.DISTANCE_LABELS, keys=["search"])
    ) == sort_rows(expected)


def test_weak_components_with_long_chain(table, split_hubs):
    edges = [
        *make_edge_case_graph(6),
        *((f"c{n}", f"c{n + 1}", 1) for n in range(90)),
        ("only", "only", 1),
    ]
    undirected = edges + [(dst, src, weight) for src, dst, weight in reversed(edges)]
    assert collect_sorted(
        components.weak_components(table(edges, EDGES_SCHEMA))
    ) == models.strongly_connected_components(undirected)


def test_strong_components_with_chained_cycles(table):
    cycle_edges = [
        (f"r{cycle}.{n}", f"r{cycle}.{(n + 1) % 3}", 1)
        for cycle in range(5)
        for n in range(3)
    ]
    edges = [
        *make_edge_case_graph(7),
        *cycle_edges,
        *((f"r{n}.1", f"r{n + 1}.2", 1) for n in range(4)),
        ("only", "only", 1),
    ]
    assert collect_sorted(
        components.strong_components(table(edges, EDGES_SCHEMA))
    ) == models.strongly_connected_components(edges)


def test_incremental_distance_updates_match_full_recompute(spark, table, tmp_path):
    edges, rng, applied_updates = make_edge_case_graph(8, 20), random.Random(8), []
    store = jobs.StoredDistances(spark, str(tmp_path), "0")
    store.load(table(edges, EDGES_SCHEMA))
    edge_keys = [edge[:2] for edge in edges] + [
        ("3", "new"),
        (None, "3"),
        ("never", "known"),
    ]
    for batch in range(3):
        changes = [
            (*key, rng.choice([None, None, 0, 1, 9, -1]))
            for key in rng.sample(edge_keys, 25)
        ]
        if batch == 2:
            changes = [(*key, None) for key in edge_keys if "0" in key]
        event_time = datetime(2025, 3, [2, 1, 3][batch], tzinfo=UTC)
        updates = [
            (len(applied_updates) + n, *change, event_time)
            for n, change in enumerate(changes)
        ]
        applied_updates += updates
        store.apply(table(updates + applied_updates[:5], "edge_updates"))
        assert dict(store.distances.read().collect()) == models.distances(
            models.apply_edge_updates(edges, applied_updates), "0"
        )


@pytest.mark.parametrize(
    "query, requests",
    [
        (queries.learned_distance_model, "path_requests"),
        (queries.trip_distance_forecast, "trip_requests"),
    ],
)
def test_distance_model_outperforms_landmark_bounds_on_road_network(
    spark, data_root, query, requests
):
    data_dir = f"{data_root}/sf0.01"
    edges = [tuple(edge) for edge in queries.load_road_edges(spark, data_dir).collect()]
    requests_df = spark.read.parquet(f"{data_dir}/{requests}.parquet").distinct()
    predictions_df = query(spark, data_dir).filter("held_out AND predicted IS NOT NULL")
    holdout_rows = predictions_df.join(requests_df, "request_id").collect()
    true_distances = {
        start: models.distances(edges, start)
        for start in {row.start_vertex for row in holdout_rows}
    }
    mae = {
        column: statistics.mean(
            abs(row[column] - true_distances[row.start_vertex][row.end_vertex])
            for row in holdout_rows
        )
        for column in ("predicted", "lower", "upper")
    }
    assert len(holdout_rows) > 100
    assert mae["predicted"] < min(mae["lower"], mae["upper"])
