"""Test that regions stay small enough for a Python worker regardless of graph size."""

from tallypath.operators.graph import regional
from tallypath.operators.graph.network import Network
from tests import models
from tests.test_graph import EDGES_SCHEMA, make_grid_graph


def test_large_graph_is_split_into_regions_of_bounded_size(table, monkeypatch):
    monkeypatch.setattr(regional, "MAX_REGION_EDGES", 100)
    edges, source = make_grid_graph(12), "(0, 0)"
    places_df = table(
        [(vertex, vertex) for vertex in models.vertices(edges)],
        "vertex string, place string",
    )
    graph = regional.RegionalGraph(Network(table(edges, EDGES_SCHEMA)), places_df)
    # Each vertex adds a zero-weight self-loop to its region's edges.
    assert (
        graph.count == 6
        and graph._saved.selectExpr("max(size(heads))").first()[0] < 200
    )
    assert dict(graph.distances(source).collect()) == models.distances(edges, source)
