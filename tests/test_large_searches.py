"""Test shuffle volume and shuffle file cleanup for graph searches with large state."""

import random
from pathlib import Path

import pytest

from tallypath.operators.graph import network
from tallypath.operators.graph.network import Network
from tallypath.runtime.lineage import get_checkpoint_folder
from tests.support import (
    counting_shuffles,
    measuring_shuffles,
    settings,
    list_shuffles_on_disk,
)
from tests.test_graph import EDGES_SCHEMA

TRIPS_SCHEMA = "start_vertex string, end_vertex string"


@pytest.fixture
def state_stays(monkeypatch):
    """Force the large-state code path, which avoids shuffling the search state."""
    monkeypatch.setattr(network, "MAX_MOVED_LABELS", 0)


def test_search_deletes_intermediate_shuffle_files(spark, table):
    road_network = Network(
        table([(str(n), str(n + 1), 1) for n in range(20)], EDGES_SCHEMA)
    )
    seeds_df = road_network.seeds({"cost": "0"})
    existing_shuffles = list_shuffles_on_disk(spark)
    assert road_network.search(seeds_df, {"cost": "weight"}).count() == 21
    assert len(list_shuffles_on_disk(spark, at_most=1, besides=existing_shuffles)) <= 1


def test_large_state_is_not_shuffled_with_messages(spark, table, state_stays):
    star_edges = [("0", f"leaf{n}", 1) for n in range(2_000)]
    road_network = Network(
        table(star_edges + [(str(n), str(n + 1), 1) for n in range(12)], EDGES_SCHEMA)
    )
    progress_iter = road_network.searching(
        road_network.seeds({"cost": "0"}), {"cost": "weight"}
    )
    assert next(progress_iter).reached > 2_000
    with measuring_shuffles(spark) as metrics:
        *_, final = progress_iter
    assert (
        final.state.filter("vertex = '12'").first().cost == 12 and metrics["rows"] < 20
    )


def test_step_on_large_graph_shuffles_only_messages(spark, table, state_stays):
    bloom_prefix = "spark.sql.optimizer.runtime.bloomFilter"
    large_graph_conf = {
        f"{bloom_prefix}.applicationSideScanSizeThreshold": "0",
        f"{bloom_prefix}.creationSideThreshold": "8000pb",
    }
    with settings(spark, large_graph_conf):
        road_network = Network(
            table([(str(n), str(n + 1), 1) for n in range(4)], EDGES_SCHEMA)
        )
        progress_iter = road_network.searching(
            road_network.seeds({"cost": "0"}), {"cost": "weight"}, steps_per_save=1
        )
        next(progress_iter)
        with counting_shuffles(spark) as shuffle_count:
            next(progress_iter)
    assert shuffle_count == [1]
