"""Tests for shortest-path searches on large graphs with a sparse frontier, where few vertices are still active."""

import pytest

from tallypath.operators.graph import network
from tallypath.operators.graph.network import Network
from tests.support import measuring_shuffles, collect_sorted
from tests.test_graph import EDGES_SCHEMA

STAR_WITH_TAIL = [("0", f"leaf{n}", 1) for n in range(2_000)] + [
    (str(n), str(n + 1), 1) for n in range(12)
]


@pytest.fixture
def large_network(monkeypatch):
    """Force the large-graph code path for the small test graphs."""
    monkeypatch.setattr(network, "MAX_SMALL_EDGES", 0)


def test_sparse_frontier_shuffles_only_changed_vertices(spark, table, large_network):
    graph = Network(table(STAR_WITH_TAIL, EDGES_SCHEMA))
    search_steps = graph.searching(
        graph.seeds({"cost": "0"}), {"cost": "weight"}, steps_per_save=4
    )
    assert next(search_steps).reached > 2_000
    with measuring_shuffles(spark) as shuffle_metrics:
        *_, final_step = search_steps
    assert (
        final_step.state.filter("vertex = '12'").first().cost == 12
        and shuffle_metrics["rows"] < 50
    )


def test_sparse_frontier_steps_count_hops(table, large_network, monkeypatch):
    monkeypatch.setattr(network, "THIN_SHARE", 2)
    graph = Network(
        table(
            [(str(n), str(n + 1), 1) for n in range(6)]
            + [("0", "3", 9), ("3", "5", 2)],
            EDGES_SCHEMA,
        )
    )
    seeds_df = graph.seeds({"cost": "0"}).selectExpr("*", "0L AS hops")
    *_, final_step = graph.searching(seeds_df, {"cost": "weight"}, count_hops=True)
    assert collect_sorted(final_step.state.drop("active")) == [
        (str(n), n, n - (n > 4)) for n in range(7)
    ]


def test_resumed_search_shuffles_state_only_for_initial_partitioning(
    spark, table, large_network
):
    graph = Network(table(STAR_WITH_TAIL, EDGES_SCHEMA))
    initial_state = [(f"leaf{n}", 1, False) for n in range(2_000)] + [("1", 1, True)]
    with measuring_shuffles(spark) as shuffle_metrics:
        result_df = graph.search(
            table(initial_state, "vertex string, cost bigint, active boolean"),
            {"cost": "weight"},
        )
    assert (
        result_df.count() == 2_012
        and result_df.filter("vertex = '12'").first().cost == 12
    )
    assert shuffle_metrics["rows"] < 2.1 * len(initial_state)
