"""Shortest-path distances from one or a few source vertices. A null distance means that there is no path.

`shortest_distances`, `shortest_distance` and the single-step functions accept negative weights; the other
functions expect non-negative weights.
"""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.operators.graph.edges import with_reverse_edges, distinct_vertices
from tallypath.operators.graph.network import Network
from tallypath.operators.graph.regional import (
    DISTANCE_LABELS,
    MAX_PLAIN_STEPS,
    AnyDepth,
    search_any_depth,
)
from tallypath.operators.graph.stepping import (
    MaxStepsExceededError,
    compute_distances_from,
    bidirectional_search,
)
from tallypath.operators.graph.stored import StoredEdges
from tallypath.operators.joins import Lookup
from tallypath.runtime.lineage import (
    cut,
    checkpoint_and_clean_shuffle,
    materialize_with_cleanup,
    passing_folder,
)
from tallypath.sources.tables import create_local_table

EDGE_SCHEMA = "src string, dst string, weight bigint"


def init_distances(edges: DataFrame, source: str) -> DataFrame:
    """Return the initial state `(vertex, distance, active)`, in which only the source is reached."""
    is_source = F.col("vertex") == source
    return distinct_vertices(edges).withColumns(
        {"distance": F.when(is_source, 0).cast("bigint"), "active": is_source}
    )


def active_frontier(state: DataFrame) -> DataFrame:
    """Return the vertices whose distance improved in the last step."""
    return state.filter("active")


def relax_edges(frontier: DataFrame, edges: DataFrame | StoredEdges) -> DataFrame:
    """Return one candidate `(vertex, distance)` for each outgoing edge of the frontier.

    Stored edges are not shuffled, and a small frontier reads only the buckets that contain its vertices.
    """
    if isinstance(edges, StoredEdges):
        out_edges = edges.follow(
            frontier.selectExpr("vertex", "true AS forwards", "distance")
        )
        return out_edges.selectExpr("head AS vertex", "distance + weight AS distance")
    frontier_lookup = Lookup(frontier.selectExpr("vertex AS src", "distance"), "src")
    return frontier_lookup.join(edges).selectExpr(
        "dst AS vertex", "distance + weight AS distance"
    )


def merge_distances(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the next state: each vertex's minimum distance, active only if a candidate strictly improved it."""
    return (
        state.selectExpr("vertex", "distance", "distance AS before")
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(
            F.min("distance").alias("distance"),
            F.expr("min(distance) IS DISTINCT FROM min(before) AS active"),
        )
    )


def lookup_distance(state: DataFrame, target: str) -> DataFrame:
    """Return the target's `(vertex, distance)`, or no rows if the target is not in the graph."""
    return state.filter(F.col("vertex") == target).select("vertex", "distance")


def hop_limited_distances(
    edges: DataFrame | StoredEdges, source: str, max_edges: int
) -> DataFrame:
    """Return the state after `max_edges` steps: the minimum cost over walks of at most that many edges."""
    state = init_distances(_rows(edges), source)
    for _ in range(max_edges):
        state = cut(state)
        state = merge_distances(state, relax_edges(active_frontier(state), edges))
    return state


def shortest_distances(edges: DataFrame | StoredEdges, source: str) -> DataFrame:
    """Return `(vertex, distance)` for every vertex. Raises `NegativeCycleError` if a negative cycle is reachable.

    The search starts with one shuffle per hop and switches to a `RegionalGraph` if the graph turns out
    to be deep. Stored edges without negative weights are searched in place using delta-stepping.
    """
    if isinstance(edges, StoredEdges):
        return distinct_vertices(edges.edges).join(
            reached_distances(edges, source), "vertex", "left"
        )
    network = Network(edges.select("src", "dst", "weight"))
    return network.vertices.join(_search_from_source(network, source), "vertex", "left")


def shortest_distance(
    edges: DataFrame | StoredEdges, source: str, target: str
) -> DataFrame:
    """Return one row `(source, target, distance)`, or no rows if the target is not in the graph.

    Without negative weights, this uses bidirectional search unless the endpoints are too many hops apart. With
    negative weights, it searches everything reachable from the source, since any negative cycle there is an error.
    """
    edges_df = _rows(edges)
    with suppress(MaxStepsExceededError):
        if isinstance(edges, StoredEdges) and not edges.has_negative:
            return _bidirectional_search(edges, source, target)
        if edges_df.filter("weight < 0").isEmpty():
            with passing_folder(edges_df.sparkSession, "edges") as temp_dir:
                return _bidirectional_search(
                    StoredEdges.write(edges_df, temp_dir), source, target
                )
    result = lookup_distance(shortest_distances(edges_df, source), target)
    return result.select(
        F.lit(source).alias("source"), F.col("vertex").alias("target"), "distance"
    )


def reached_distances(edges: DataFrame | StoredEdges, source: str) -> DataFrame:
    """Return the rows of `shortest_distances` for only the vertices reachable from the source."""
    if isinstance(edges, StoredEdges) and not edges.has_negative:
        with suppress(MaxStepsExceededError):
            return compute_distances_from(edges, source, max_steps=2 * MAX_PLAIN_STEPS)
    return _search_from_source(
        Network(_rows(edges).select("src", "dst", "weight")), source
    )


def hop_counts(edges: DataFrame, source: str) -> DataFrame:
    """Return `(vertex, hops)` for every vertex: the minimum number of edges from the source, ignoring weights."""
    unit_distances = shortest_distances(
        edges.selectExpr("src", "dst", "1 AS weight"), source
    )
    return unit_distances.selectExpr("vertex", "int(distance) AS hops")


def round_trip_distances(edges: DataFrame, depot: str) -> DataFrame:
    """Return `(vertex, outbound, inbound, round_trip)`: each vertex's distance from and to the depot, and the sum."""
    network = Network(with_reverse_edges(edges))
    seeds = network.seeds({"outbound": depot, "inbound": depot})
    reached = search_any_depth(
        network, seeds, {"outbound": "weight", "inbound": "back_weight"}
    )
    return network.vertices.join(reached, "vertex", "left").selectExpr(
        "*", "outbound + inbound AS round_trip"
    )


def nearest_depot(edges: DataFrame, depots: Sequence[str]) -> DataFrame:
    """Return `(vertex, depot, distance)` for the depot nearest to each vertex. Ties go to the first depot listed.

    Runs a single multi-source search whose label is encoded as `distance * len(depots) + depot index`.
    """
    num_depots = len(depots)
    network = Network(
        edges.selectExpr("src", "dst", f"bigint(weight) * {num_depots} AS weight")
    )
    seeds = network.spark.range(1).select(
        F.posexplode(F.lit(list(depots))).alias("label", "vertex")
    )
    return network.vertices.join(
        search_any_depth(network, seeds, {"label": "weight"}), "vertex", "left"
    ).select(
        "vertex",
        F.get(F.lit(list(depots)), F.expr(f"int(label % {num_depots})")).alias("depot"),
        F.expr(f"label div {num_depots} AS distance"),
    )


def depot_distances(edges: DataFrame, depots: Sequence[str]) -> DataFrame:
    """Return `(vertex, distances)` for the vertices reachable from any depot, with one array element per depot."""
    network = Network(edges)
    starts = {f"from_{index}": depot for index, depot in enumerate(depots)}
    reached = search_any_depth(
        network, network.seeds(starts), dict.fromkeys(starts, "weight")
    )
    return reached.selectExpr("vertex", f"array({', '.join(starts)}) AS distances")


def prune_edges_between_depots(edges: DataFrame, depots: Sequence[str]) -> DataFrame:
    """Return a subgraph that contains every shortest path between depots, provided they are mutually reachable.

    The route via the highest-degree depot (the hub) is an upper bound on each such path. Two forward-and-backward
    searches find the edges that can satisfy that bound, regardless of the number of depots. Every depot in the
    graph gets a zero-weight self-loop.
    """

    def filter_edges_within_bound() -> DataFrame:
        endpoints = edges.selectExpr("explode(array(src, dst)) AS vertex").filter(
            F.col("vertex").isin(list(depots))
        )
        ranked_depots = [
            row.vertex
            for row in endpoints.groupBy("vertex")
            .count()
            .orderBy(F.desc("count"), "vertex")
            .collect()
        ]
        self_loops = create_local_table(
            edges.sparkSession,
            [(depot, depot, 0) for depot in ranked_depots],
            EDGE_SCHEMA,
        )
        if not ranked_depots:
            return self_loops
        network = Network(with_reverse_edges(edges))
        labels = {"outbound": "weight", "inbound": "back_weight"}
        with AnyDepth(network) as searcher:
            hub_distances = searcher.search(
                network.seeds(dict.fromkeys(labels, ranked_depots[0])), labels
            )
            # Seed each depot with its negated distance to or from the hub, which shifts the bound to zero.
            seeds = hub_distances.filter(F.col("vertex").isin(ranked_depots)).dropna()
            shifted = searcher.search(
                seeds.selectExpr(
                    "vertex", "-inbound AS outbound", "-outbound AS inbound"
                ),
                labels,
            )
        vertex_lookup = Lookup(shifted.filter("outbound + inbound <= 0"), "vertex")
        src_joined = vertex_lookup.renamed("src", "before", "_inbound").join(
            edges.select("src", "dst", "weight")
        )
        pruned = (
            vertex_lookup.renamed("dst", "_outbound", "after")
            .join(src_joined)
            .filter("before + weight + after <= 0")
        )
        return checkpoint_and_clean_shuffle(
            pruned.select(*self_loops.columns).union(self_loops)
        )

    return materialize_with_cleanup(filter_edges_within_bound)


def service_areas(edges: DataFrame, depots: Sequence[str], budget: int) -> DataFrame:
    """Return `(depot, vertex, distance, depots)` for the vertices within `budget` of each depot.

    The `depots` column counts the depots that cover the vertex.
    """
    with AnyDepth(Network(edges)) as searcher:
        areas = searcher.areas(depots, budget).withColumnRenamed("start", "depot")
    return areas.selectExpr("*", "int(count(*) OVER (PARTITION BY vertex)) AS depots")


def closure_impact(edges: DataFrame, source: str, closures: Sequence[str]) -> DataFrame:
    """Return `(closed, vertex, old_distance, new_distance)` where closing one vertex lengthens or cuts off a route.

    The baseline and all closure scenarios are computed as separate labels of a single search.
    """
    scenarios = {f"case_{index}": closed for index, closed in enumerate(closures)}
    scenario_weights = {
        f"{scenario}_weight": F.when(
            (F.col("src") != closed) & (F.col("dst") != closed), F.col("weight")
        )
        for scenario, closed in scenarios.items()
    }
    network = Network(edges.withColumns(scenario_weights))
    labels = {"old_distance": "weight", **dict(zip(scenarios, scenario_weights))}
    scenario_results = F.arrays_zip(
        F.lit(list(closures)).alias("closed"), F.array(*scenarios).alias("new_distance")
    )
    return (
        search_any_depth(network, network.seeds(dict.fromkeys(labels, source)), labels)
        .select("vertex", "old_distance", F.inline(scenario_results))
        .filter("vertex != closed AND new_distance IS DISTINCT FROM old_distance")
        .select("closed", "vertex", "old_distance", "new_distance")
    )


def _rows(edges: DataFrame | StoredEdges) -> DataFrame:
    return edges.edges if isinstance(edges, StoredEdges) else edges


def _search_from_source(network: Network, source: str) -> DataFrame:
    return search_any_depth(
        network, network.seeds({"distance": source}), DISTANCE_LABELS
    )


def _bidirectional_search(edges: StoredEdges, source: str, target: str) -> DataFrame:
    known_vertices = edges.known([source, target])
    distance = (
        bidirectional_search(edges, source, target, max_steps=MAX_PLAIN_STEPS).meeting
        if known_vertices == {source, target}
        else None
    )
    result_rows = [(source, target, distance)] if target in known_vertices else []
    return create_local_table(
        edges.spark, result_rows, "source string, target string, distance bigint"
    )
