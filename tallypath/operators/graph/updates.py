"""Incremental updates `(update_id, src, dst, weight, changed_at)` to a road network; a null weight deletes the edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.operators.graph.distances import DISTANCE_LABELS
from tallypath.operators.graph.edges import distinct_vertices
from tallypath.operators.graph.network import Network
from tallypath.operators.graph.regional import AnyDepth
from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import latest_per_key
from tallypath.runtime.lineage import materialize, release

EDGE_KEY = ["src", "dst"]
VALID_UPDATE_CONDITION = (
    "src IS NOT NULL AND dst IS NOT NULL AND coalesce(weight >= 0, true)"
)


def get_edge_changes(edges: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each edge's latest valid update, if it is newer than the stored one, with the edge's `old_weight`."""
    version_cols = ["changed_at", "update_id"]
    stored = edges.select(
        *EDGE_KEY,
        F.col("weight").alias("old_weight"),
        F.struct(*version_cols).alias("stored"),
    )
    return (
        latest_per_key(updates.filter(VALID_UPDATE_CONDITION), EDGE_KEY, version_cols)
        .join(stored, EDGE_KEY, "left")
        .filter(
            F.col("stored.update_id").isNull()
            | (F.struct(*version_cols) > F.col("stored"))
        )
        .drop("stored")
    )


def repair_distances(
    distances: DataFrame, new_edges: DataFrame, changes: DataFrame, source: str
) -> DataFrame:
    """Return `(vertex, distance)` for the vertices reachable after `changes`, given the previous `distances`.

    A distance is invalidated if a shortest path to its vertex used an edge that is now more expensive or deleted.
    The other distances are still achievable, so the search resumes from them. Only `source`, the source vertices
    of changed edges and the predecessors of invalidated vertices start out active.
    """
    old_weights = changes.select(*EDGE_KEY, "old_weight", F.lit(True).alias("changed"))
    edges = materialize(
        new_edges.join(old_weights, EDGE_KEY, "left").selectExpr(
            *EDGE_KEY,
            "weight",
            "2 * if(changed, old_weight, weight) AS doubled_old_weight",
        )
    )
    network = Network(edges)
    worsened = changes.filter(
        "old_weight IS NOT NULL AND coalesce(weight > old_weight, true)"
    )
    distance_lookup = Lookup(
        distances.join(distinct_vertices(worsened), "vertex", "left_semi"), "vertex"
    )
    for endpoint in EDGE_KEY:
        worsened = distance_lookup.renamed(endpoint, f"{endpoint}_distance").join(
            worsened
        )
    affected = worsened.filter("src_distance + old_weight = dst_distance").selectExpr(
        "dst AS vertex", "true AS active"
    )

    # A mark is twice the distance, plus 1 while the distance is valid. The even marks of invalidated vertices
    # then propagate along exactly the edges that were on shortest paths.
    marks = distances.join(affected.distinct(), "vertex", "left").selectExpr(
        "vertex",
        "2 * distance + if(active, 0, 1) AS mark",
        "coalesce(active, false) AS active",
    )
    with AnyDepth(network) as searcher:
        marked = searcher.search(marks, {"mark": "doubled_old_weight"})
        invalidated = Lookup(
            marked.filter("mark % 2 = 0").selectExpr("vertex AS dst"), "dst"
        )
        predecessors = invalidated.join(edges.select(*EDGE_KEY), "left_semi").select(
            "src"
        )
        frontier = predecessors.union(changes.filter("weight >= 0").select("src"))
        still_valid = marked.filter("mark % 2 = 1").join(
            frontier.distinct(), F.expr("vertex = src"), "left"
        )
        seeds = still_valid.selectExpr(
            "vertex", "mark div 2 AS distance", "src IS NOT NULL AS active"
        )
        source_seed = network.seeds({"distance": source}).selectExpr(
            "*", "true AS active"
        )
        repaired = searcher.search(seeds.union(source_seed), DISTANCE_LABELS)
    release(edges)
    return repaired
