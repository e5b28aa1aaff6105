"""Test the shuffle cost of partitioning a network, and that its layout does not leak into search results."""

import pytest

from tallypath.operators.graph import network
from tallypath.operators.graph.network import Network
from tests import models
from tests.support import measuring_shuffles, collect_sorted, list_shuffles_on_disk
from tests.test_graph import EDGES_SCHEMA


@pytest.mark.parametrize("small_edges", [0, network.MAX_SMALL_EDGES])
def test_edges_are_shuffled_once_and_leave_no_shuffle_files(
    spark, table, monkeypatch, small_edges
):
    monkeypatch.setattr(network, "MAX_SMALL_EDGES", small_edges)
    edges = [(str(a), str(b), 1 + a * b % 7) for a in range(50) for b in range(50)]
    edges_df = table([*edges, ("1", "2", 99)], EDGES_SCHEMA)
    existing_shuffles = list_shuffles_on_disk(spark)
    with measuring_shuffles(spark) as metrics:
        road_network = Network(edges_df)
    assert metrics["rows"] < 1.2 * len(edges)
    assert not list_shuffles_on_disk(spark, at_most=0, besides=existing_shuffles)
    assert collect_sorted(road_network.edges.drop("from_hub")) == sorted(edges)


def test_large_state_search_result_excludes_hub_replicas(table, monkeypatch):
    monkeypatch.setattr(network, "MAX_MOVED_LABELS", 0)
    edges = [(str(n), str(n + 1), 1) for n in range(7)] + [
        ("7", f"leaf{n % 600}", n) for n in range(900)
    ]
    road_network = Network(table(edges, EDGES_SCHEMA))
    result_df = road_network.search(
        road_network.seeds({"cost": "0"}), {"cost": "weight"}
    )
    assert road_network.has_hubs and collect_sorted(result_df) == sorted(
        models.distances(edges, "0").items()
    )
