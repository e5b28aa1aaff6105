"""Connected components of a document or URL graph, using alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). No step increases the edge count,
and a path converges in a number of steps logarithmic in its length. Edges of high-degree nodes are partially
aggregated before the shuffle, and joined in a way that lets adaptive query execution split skewed partitions.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.runtime.lineage import cut, materialize_with_metrics, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every endpoint of the edges `(src, dst)`. A component's id is its smallest node.

    Edges are undirected. Self-loops and edges with a null endpoint are dropped. `edges` is read twice.
    """
    edges = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    )
    stale_checkpoints = []
    for step in cycle([_large_star, _small_star]):
        adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        min_neighbours, metrics = materialize_with_metrics(
            adjacency.groupBy("node").agg(
                F.least("node", F.min("other")).alias("component"),
                F.count("*").alias("degree"),
            ),
            unsettled="count_if(component < node AND degree > 1)",
        )
        if not metrics["unsettled"]:
            release(*stale_checkpoints)
            return min_neighbours.drop("degree")
        edges = cut(step(edges, min_neighbours).distinct())
        release(min_neighbours, *stale_checkpoints)
        stale_checkpoints = [edges]


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(least, F.expr("low = node")).selectExpr(
        "high", "component AS low"
    )


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = edges.join(least, F.expr("high = node"))
    return joined.selectExpr(
        "if(low = component, high, low) AS high", "component AS low"
    )
