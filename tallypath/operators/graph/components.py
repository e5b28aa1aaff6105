"""Connected components as `(vertex, component, size)`, each identified by its smallest vertex in code point order."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.operators.graph.edges import (
    with_reverse_edges,
    vertex_degrees,
    distinct_vertices,
)
from tallypath.operators.graph.network import Network
from tallypath.operators.graph.regional import search_any_depth
from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import with_global_rank
from tallypath.runtime.lineage import cut, materialize, release
from tallypath.sources.tables import create_local_table

STEPS_BEFORE_CONTRACTING = 12


def weak_components(edges: DataFrame) -> DataFrame:
    """Compute the weakly connected components, ignoring edge direction."""
    return _labels_to_components(_compute_weak_labels(edges))


def strong_components(edges: DataFrame) -> DataFrame:
    """Compute the strongly connected components by forward and backward label propagation.

    Each vertex is labeled with the minimum rank among the vertices that reach it and among those it reaches.
    If the two labels match, they identify its component. Edges between differently labeled vertices cannot
    be on a cycle, so they are dropped before the next iteration. High-degree vertices rank first, so the giant
    component is found in the first iteration. Searches that take many steps fall back to regional search.
    """
    resolved_parts = []
    remaining_edges = edges.filter("src != dst").select("src", "dst")
    while not remaining_edges.isEmpty():
        order_by = [
            F.expr("double(in_neighbours) * out_neighbours").desc(),
            F.xxhash64("vertex"),
            "vertex",
        ]
        seeds = with_global_rank(vertex_degrees(remaining_edges), order_by).selectExpr(
            "vertex", "rank AS above", "rank AS below"
        )
        network = Network(with_reverse_edges(remaining_edges, "0", "0"))
        labels = search_any_depth(
            network, seeds, {"above": "weight", "below": "back_weight"}
        )
        resolved_parts.append(
            labels.filter("above = below").selectExpr(
                "vertex", f"concat({len(resolved_parts)}, ':', above) AS label"
            )
        )
        unresolved = labels.filter("above != below").selectExpr(
            "vertex", "struct(above, below) AS label"
        )
        remaining_edges = materialize(
            _with_endpoint_labels(remaining_edges, unresolved)
            .filter("src_label = dst_label")
            .select("src", "dst")
        )
    resolved_labels = reduce(
        DataFrame.union,
        resolved_parts,
        create_local_table(edges.sparkSession, [], "vertex string, label string"),
    )
    return (
        distinct_vertices(edges)
        .join(_labels_to_components(resolved_labels), "vertex", "left")
        .selectExpr(
            "vertex",
            "coalesce(component, vertex) AS component",
            "coalesce(size, 1) AS size",
        )
    )


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges `(src, dst, weight)` of a minimum spanning forest, ignoring direction (Boruvka's algorithm)."""
    remaining_edges = materialize(
        edges.filter("src != dst").select(
            "src", "dst", F.struct("weight", "src", "dst").alias("edge")
        )
    )
    forest = cut(remaining_edges.limit(0))
    while not remaining_edges.isEmpty():
        incident_edges = remaining_edges.select(
            F.explode(F.array("src", "dst")).alias("end"),
            F.struct("edge", "src", "dst").alias("link"),
        )
        min_edges = cut(
            incident_edges.groupBy("end")
            .agg(F.min("link").alias("link"))
            .select("link.*")
            .distinct()
        )
        forest = forest.unionByName(min_edges)
        cross_edges = _with_endpoint_labels(
            remaining_edges, _compute_weak_labels(min_edges)
        ).filter("src_label != dst_label")
        contracted_endpoints = (
            F.expr(f"string({func_name}(src_label, dst_label))")
            for func_name in ("least", "greatest")
        )
        remaining_edges, previous_edges = (
            materialize(
                cross_edges.groupBy(*contracted_endpoints)
                .agg(F.min("edge"))
                .toDF(*remaining_edges.columns)
            ),
            remaining_edges,
        )
        release(previous_edges)
    return forest.select("edge.src", "edge.dst", "edge.weight")


def _compute_weak_labels(edges: DataFrame) -> DataFrame:
    """Return `(vertex, label)` with one label per weakly connected component.

    Vertices are numbered in hash order and propagate the minimum label. If that has not converged after a few
    steps, vertices with the same label are contracted and the smaller graph is labeled recursively, so a chain
    of length n takes O(log n) steps.
    """
    network = Network(
        edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "0 AS weight")
    )
    hash_ordered_vertices = network.vertices.sortWithinPartitions(F.xxhash64("vertex"))
    seeds = cut(
        hash_ordered_vertices.withColumn("label", F.monotonically_increasing_id())
    )
    for progress in network.searching(seeds, {"label": "weight"}):
        labels = progress.state.drop("active")
        if progress.settled:
            return labels
        if progress.steps >= STEPS_BEFORE_CONTRACTING:
            break
    cross_edges = _with_endpoint_labels(edges, labels).filter("src_label != dst_label")
    contracted_labels = _compute_weak_labels(
        materialize(
            cross_edges.selectExpr(
                "string(src_label) AS src", "string(dst_label) AS dst"
            ).distinct()
        )
    )
    label_mapping = Lookup(
        contracted_labels.selectExpr("bigint(vertex) AS label", "label AS merged"),
        "label",
    )
    return cut(
        label_mapping.join(labels, "left").selectExpr(
            "vertex", "coalesce(2 * merged + 1, 2 * label) AS label"
        )
    )


def _with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labels_by_vertex = Lookup(labels, "vertex")
    for endpoint in ("src", "dst"):
        edges = labels_by_vertex.renamed(endpoint, f"{endpoint}_label").join(edges)
    return edges


def _labels_to_components(labels: DataFrame) -> DataFrame:
    component_stats = labels.groupBy("label").agg(
        F.min("vertex").alias("component"), F.count("*").alias("size")
    )
    return (
        Lookup(component_stats, "label")
        .join(labels)
        .select("vertex", "component", "size")
    )
