"""Test skew detection with many concurrent searches whose frontiers do not overlap."""

from tallypath.operators.graph import network
from tallypath.operators.graph.network import Network
from tests.test_graph import EDGES_SCHEMA


def test_skew_detection_skips_edge_scan_when_no_vertex_is_hot(table, monkeypatch):
    graph = Network(table([("0", "1", 1)], EDGES_SCHEMA))
    searches = [(n, str(n), True) for n in range(2 * network.MIN_CROWD)]
    state_df = table(searches, "bundle int, vertex string, active boolean")
    monkeypatch.delattr(graph, "_loop_arcs")
    assert graph._crowded_vertices(state_df, graph.size) is None
