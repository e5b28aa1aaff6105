"""Edge list cleaning and statistics. Vertices are the edge endpoints, compared as exact strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# In a road network a negative weight is an error code, not a cost.
VALID_EDGE_CONDITION = (
    "src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL AND weight >= 0"
)

# To break ties between paths by hop count, `cost` packs the count into this many low bits, below the total weight.
# A path that would overflow them passes a vertex where they are all set, so it raises rather than give a wrong result.
HOP_BITS = 16
MAX_HOPS = 2**HOP_BITS - 1
DISTANCE_FROM_COST_SQL = f"""
    if(cost & {MAX_HOPS} = {MAX_HOPS}, raise_error('A path has {MAX_HOPS} edges.'), shiftright(cost, {HOP_BITS}))
    AS distance"""
HOPS_FROM_COST_SQL = f"int(cost & {MAX_HOPS}) AS hops"


def filter_valid_edges(df: DataFrame) -> DataFrame:
    """Return the valid edges as `(src, dst, weight)` with 64-bit weights."""
    return df.filter(VALID_EDGE_CONDITION).selectExpr(
        "src", "dst", "bigint(weight) AS weight"
    )


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Keep the minimum-weight edge for each `(src, dst)`."""
    return edges.groupBy("src", "dst").agg(F.min("weight").alias("weight"))


def distinct_vertices(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS vertex").distinct()


def with_hop_costs(edges: DataFrame) -> DataFrame:
    """Re-weight edges so that paths compare by total weight first and by hop count second.

    This gives zero-weight cycles a positive cost, so shortest paths never include them.
    """
    return edges.selectExpr(
        "src", "dst", f"bigint(weight) * {2**HOP_BITS} + 1 AS weight"
    )


def with_reverse_edges(
    edges: DataFrame, weight: str = "weight", back_weight: str = "weight"
) -> DataFrame:
    """Return two rows per edge: the forward edge with a `weight` and the reverse edge with a `back_weight`."""
    stack_args = (
        f"src, dst, bigint({weight}), NULL, dst, src, NULL, bigint({back_weight})"
    )
    return edges.selectExpr(
        f"stack(2, {stack_args}) AS (src, dst, weight, back_weight)"
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Count each vertex's edges and distinct neighbours (excluding itself) in each direction, and its self-loops."""
    return (
        edges.groupBy("src", "dst")
        .count()
        .selectExpr(
            "stack(2, src, true, dst, false) AS (vertex, leaves)",
            "src = dst AS is_loop",
            "count",
        )
        .groupBy("vertex")
        .agg(
            F.expr("sum(if(leaves, count, 0)) AS out_edges"),
            F.expr("sum(if(leaves, 0, count)) AS in_edges"),
            F.expr("count_if(leaves AND NOT is_loop) AS out_neighbours"),
            F.expr("count_if(NOT leaves AND NOT is_loop) AS in_neighbours"),
            F.expr("sum(if(leaves AND is_loop, count, 0)) AS loops"),
        )
    )


def find_hub_vertices(edges: DataFrame, count: int) -> list[str]:
    """Return the top `count` vertices by number of (in-neighbour, out-neighbour) pairs."""
    neighbour_pairs = F.expr("double(in_neighbours) * out_neighbours")
    return [
        row.vertex
        for row in vertex_degrees(edges)
        .orderBy(neighbour_pairs.desc(), "vertex")
        .take(count)
    ]
