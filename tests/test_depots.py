"""Tests that route planning searches only the edges that can lie on a path between depots."""

import pytest

from tallypath.operators.graph import distances
from tallypath.operators.routes import depots
from tests import models
from tests.support import measuring_shuffles, collect_sorted
from tests.test_graph import EDGES_SCHEMA, make_edge_case_graph


@pytest.mark.parametrize("seed", [1, 2])
def test_pruning_preserves_shortest_paths_between_depots(table, seed):
    edges = make_edge_case_graph(seed)
    connected_depots = [
        v
        for v in sorted(models.distances(edges, "0"))
        if "0" in models.distances(edges, v)
    ][:5]
    retained_edges = collect_sorted(
        distances.prune_edges_between_depots(
            table(edges, EDGES_SCHEMA), [*connected_depots, "i", "unknown"]
        )
    )
    assert (
        len(connected_depots) == 5
        and len(retained_edges) < len(edges)
        and ("i", "i", 0) in retained_edges
    )
    for source in connected_depots:
        actual, expected = models.shortest_paths(
            retained_edges, source
        ), models.shortest_paths(edges, source)
        assert [actual[target] for target in connected_depots] == [
            expected[target] for target in connected_depots
        ]


def test_route_planning_does_not_shuffle_every_depot_vertex_pair(spark, table):
    depot_ids = [str(n) for n in range(24)]
    num_leaves = 3_000
    edges = [
        edge for depot in depot_ids[1:] for edge in (("0", depot, 1), (depot, "0", 1))
    ]
    edges += [
        edge
        for n in range(num_leaves)
        for edge in (("0", f"s{n}", 1), (f"s{n}", "0", 1))
    ]
    with measuring_shuffles(spark) as shuffle_metrics:
        legs = collect_sorted(
            depots.plan_road_route(table(edges, EDGES_SCHEMA), depot_ids)
        )
    assert len(legs) == 23 and sum(leg[3] for leg in legs) == 44
    assert shuffle_metrics["rows"] < 60 * num_leaves
