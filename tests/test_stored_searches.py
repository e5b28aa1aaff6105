"""Tests for bucketed edge storage and the searches over it, whose cost scales with frontier size."""

import re

import pytest
from pyspark.sql import functions as F

from tallypath.operators.graph import distances, stepping, stored
from tallypath.operators.graph.cycles import NegativeCycleError
from tallypath.operators.graph.stored import StoredEdges
from tallypath.runtime import lineage
from tests import models
from tests.support import get_executed_plan, collect_sorted, settings
from tests.test_graph import EDGES_SCHEMA, make_grid_graph, make_edge_case_graph

FRONTIER_SCHEMA = "vertex string, distance bigint"


@pytest.fixture(scope="module")
def grid_path(table, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("grid") / "edges")
    StoredEdges.write(table(make_grid_graph(60), EDGES_SCHEMA), path, buckets=16)
    return path


@pytest.fixture(scope="module")
def stored_tangle(table, tmp_path_factory):
    """Store the edge-case graph with the skew settings overridden so that even its small hub vertex is salted."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stored, "MIN_HUB_EDGES", 4)
        patch.setattr(stored, "LANES_PER_BUCKET", 50)
        return StoredEdges.write(
            table(make_edge_case_graph(5), EDGES_SCHEMA),
            str(tmp_path_factory.mktemp("tangle") / "edges"),
            buckets=3,
        )


def test_stored_edges_round_trip(stored_tangle):
    assert collect_sorted(stored_tangle.edges) == sorted(make_edge_case_graph(5))
    assert stored_tangle.known(["0", "", "1 ", "farther", "1  ", ">0:0"]) == {
        "0",
        "",
        "1 ",
        "farther",
    }


@pytest.mark.parametrize("size", [0, 2, 40])
def test_relax_edges_matches_plain_join(table, stored_tangle, size):
    frontier = [
        (vertex, dist)
        for dist, vertex in enumerate(
            sorted(models.vertices(make_edge_case_graph(5)))[:size]
        )
    ]
    expected = sorted(
        (dst, dist + weight)
        for vertex, dist in frontier
        for src, dst, weight in make_edge_case_graph(5)
        if src == vertex
    )
    assert (
        collect_sorted(
            distances.relax_edges(table(frontier, FRONTIER_SCHEMA), stored_tangle)
        )
        == expected
    )


def test_small_frontier_prunes_buckets(spark, table, grid_path):
    candidates_df = distances.relax_edges(
        table([("(3, 4)", 0), ("(50, 9)", 0)], FRONTIER_SCHEMA),
        StoredEdges(spark, grid_path),
    )
    assert len(candidates_df.collect()) == 8
    assert (
        int(
            re.search(
                r"SelectedBucketsCount: (\d+) out of 16",
                get_executed_plan(candidates_df)[0],
            )[1]
        )
        <= 2
    )


@pytest.mark.parametrize("shuffle_partitions", ["3", "50"])
def test_bucketed_join_in_new_session_shuffles_only_frontier(
    spark, grid_path, shuffle_partitions
):
    new_session = spark.newSession()
    frontier_df = new_session.range(900).selectExpr(
        "concat('(', id div 30, ', ', id % 30, ')') AS vertex", "0L AS distance"
    )
    with settings(new_session, {"spark.sql.shuffle.partitions": shuffle_partitions}):
        candidates_df = distances.relax_edges(
            frontier_df, StoredEdges(new_session, grid_path)
        )
        assert len(candidates_df.collect()) == 4 * 900 - 60
    assert get_executed_plan(candidates_df)[1] == [900]


def test_hub_vertex_is_salted_across_buckets(spark, tmp_path):
    edges_df = spark.range(40_000).selectExpr(
        "string(if(id % 4 > 0, 0, id)) AS src", "string(id) AS dst", "1 AS weight"
    )
    StoredEdges.write(edges_df, f"{tmp_path}/edges", buckets=16)
    rows_per_file_df = (
        spark.read.parquet(f"{tmp_path}/edges/arcs")
        .groupBy(F.input_file_name())
        .count()
    )
    assert max(count for _, count in rows_per_file_df.collect()) < 15_000
    with pytest.raises(FileExistsError):
        StoredEdges.write(edges_df, f"{tmp_path}/edges")


@pytest.mark.parametrize("delta", [1, None, 2**40])
def test_delta_stepping_matches_brute_force_for_any_delta(
    stored_tangle, monkeypatch, delta
):
    monkeypatch.setattr(stepping, "MIN_SETTLED_ROWS", 2)
    actual_df = stepping.compute_distances_from(stored_tangle, "0", delta)
    assert collect_sorted(actual_df) == sorted(
        models.distances(make_edge_case_graph(5), "0").items()
    )


def test_rows_per_iteration_scale_with_frontier_not_visited_set(
    spark, tmp_path, monkeypatch
):
    num_chains = 300
    chain_length = 16
    checkpoint_stats = []
    edges_df = spark.range(num_chains * chain_length).selectExpr(
        f"string(greatest(id - {num_chains}, -1)) AS src",
        "string(id) AS dst",
        "1 AS weight",
    )

    def checkpoint_and_record(df):
        result_df = original_cut(df)
        checkpoint_stats.append(
            (
                sum(get_executed_plan(df)[1]),
                result_df.count() if "distance_active" in df.columns else 0,
            )
        )
        return result_df

    original_cut = lineage.cut
    monkeypatch.setattr(lineage, "cut", checkpoint_and_record)
    monkeypatch.setattr(stepping, "MIN_SETTLED_ROWS", 1)
    actual_df = stepping.compute_distances_from(
        StoredEdges.write(edges_df, f"{tmp_path}/edges", buckets=4), "-1"
    )
    assert collect_sorted(actual_df) == sorted(
        (str(vertex), vertex // num_chains + 1)
        for vertex in range(-1, num_chains * chain_length)
    )
    assert max(shuffled_rows for shuffled_rows, _ in checkpoint_stats) == 2 * num_chains
    assert max(state_rows for _, state_rows in checkpoint_stats) <= 3 * num_chains


@pytest.mark.parametrize(
    ("source", "target"),
    [("0", "farther"), ("7", "01"), ("", "1 "), ("i", "j"), ("0", "i"), ("far", "far")]
    + [("x", "0"), ("0", "x"), ("x", "x")],
)
def test_bidirectional_search_matches_brute_force(stored_tangle, source, target):
    expected = (
        [
            (
                source,
                target,
                models.distances(make_edge_case_graph(5), source).get(target),
            )
        ]
        if target != "x"
        else []
    )
    assert (
        collect_sorted(distances.shortest_distance(stored_tangle, source, target))
        == expected
    )


def test_bidirectional_search_continues_past_first_meeting_point(table):
    edges = [
        ("s", "m", 10),
        ("m", "t", 10),
        *((a, b, 3) for a, b in zip("sabcde", "abcdet")),
    ]
    assert collect_sorted(
        distances.shortest_distance(table(edges, EDGES_SCHEMA), "s", "t")
    ) == [("s", "t", 18)]


def test_bidirectional_search_visits_few_vertices_for_nearby_target(spark, grid_path):
    search = stepping.bidirectional_search(
        StoredEdges(spark, grid_path), "(30, 30)", "(33, 34)"
    )
    assert (
        search.meeting
        == models.dijkstra(make_grid_graph(60), "(30, 30)")["(33, 34)"][0]
    )
    assert search.reached < 0.05 * 60 * 60


def test_falls_back_to_regional_search_after_step_limit(spark, grid_path, monkeypatch):
    monkeypatch.setattr(distances, "MAX_PLAIN_STEPS", 1)
    edges = StoredEdges(spark, grid_path)
    expected = {
        v: d for v, (d, _) in models.dijkstra(make_grid_graph(60), "(0, 0)").items()
    }
    assert (
        distances.shortest_distance(edges, "(0, 0)", "(59, 58)").first().distance
        == expected["(59, 58)"]
    )
    assert dict(distances.shortest_distances(edges, "(0, 0)").collect()) == expected


def test_negative_weights_use_full_search_with_cycle_detection(table, tmp_path):
    edges = StoredEdges.write(
        table([("s", "t", 1), ("t", "a", 50), ("a", "a", -1)], EDGES_SCHEMA),
        f"{tmp_path}/edges",
    )
    with pytest.raises(NegativeCycleError):
        distances.shortest_distance(edges, "s", "t")
    with pytest.raises(ValueError, match="without negative weights"):
        stepping.compute_distances_from(edges, "s")


def test_empty_graph_can_be_stored_and_searched(table, tmp_path):
    edges = StoredEdges.write(table([], EDGES_SCHEMA), f"{tmp_path}/edges")
    assert distances.shortest_distances(edges, "a").collect() == []
    assert distances.shortest_distance(edges, "a", "a").collect() == []
