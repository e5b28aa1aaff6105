"""Queries over the raw graph in `adjacency_lines` and the road network in `graph_edges`."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypath.jobs import graph as jobs
from tallypath.operators.graph import (
    centrality,
    components,
    cycles,
    distances,
    edges,
    landmarks,
    paths,
)
from tallypath.operators.graph.stored import StoredEdges
from tallypath.runtime.lineage import cut, new_scratch_path
from tallypath.sources.adjacency_files import parse_adjacency, select_valid_edges
from tallypath.sources.tables import read_table, write_table

DEPOTS = [str(number) for number in range(36)]
MAIN_DEPOT = DEPOTS[0]
LANDMARKS = DEPOTS[:8]
CLOSED_DEPOTS = DEPOTS[1:4]
SERVICE_BUDGET = 120
MAX_HOPS = 4
NUM_REGIONS = 16
ROAD_TARGET = "100"
FORECAST_FROM = datetime(2025, 3, 22, tzinfo=UTC)


def load_road_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges.filter_valid_edges(read_table(spark, data_dir, "graph_edges"))


def load_raw_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut(
        select_valid_edges(
            parse_adjacency(read_table(spark, data_dir, "adjacency_lines", spread=True))
        )
    )


def store_edges(edges_df: DataFrame) -> StoredEdges:
    return StoredEdges.write(edges_df, new_scratch_path(edges_df.sparkSession, "edges"))


def store_regions(spark: SparkSession, data_dir: str) -> jobs.StoredRegions:
    regions = jobs.StoredRegions(spark, new_scratch_path(spark, "regions"))
    regions.write(load_road_edges(spark, data_dir), NUM_REGIONS)
    return regions


def adjacency_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw adjacency lines into a typed edge table, flagging malformed lines."""
    output_dir = new_scratch_path(spark, "adjacency")
    lines = read_table(spark, data_dir, "adjacency_lines", spread=True)
    return jobs.load_adjacency(lines, f"{output_dir}/edges", f"{output_dir}/quarantine")


def adjacency_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the road network as adjacency-list text."""
    output_dir = new_scratch_path(spark, "adjacency")
    return jobs.export_adjacency(
        read_table(spark, data_dir, "graph_edges"),
        f"{output_dir}/lines",
        f"{output_dir}/quarantine",
    )


def init_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the raw graph's distances for a search from the main depot."""
    return distances.init_distances(load_raw_edges(spark, data_dir), MAIN_DEPOT)


def relax_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relax the main depot's outgoing edges in the raw graph and return the candidate distances."""
    raw_edges = load_raw_edges(spark, data_dir)
    frontier = distances.active_frontier(
        distances.init_distances(raw_edges, MAIN_DEPOT)
    )
    return distances.relax_edges(frontier, store_edges(raw_edges))


def merge_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw graph's distances after the first round of edge relaxation."""
    return distances.hop_limited_distances(
        load_raw_edges(spark, data_dir), MAIN_DEPOT, 1
    )


def hop_limited_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest distances from the main depot in the raw graph, using at most four hops."""
    return distances.hop_limited_distances(
        store_edges(load_raw_edges(spark, data_dir)), MAIN_DEPOT, MAX_HOPS
    )


def active_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices whose distance improved in the fourth round of edge relaxation."""
    return distances.active_frontier(hop_limited_distances(spark, data_dir))


def shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the shortest distance from the main depot to every vertex of the raw graph."""
    distances_df = distances.shortest_distances(
        load_raw_edges(spark, data_dir), MAIN_DEPOT
    )
    return write_table(distances_df, new_scratch_path(spark, "distances"), "vertex")


def lookup_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the last depot in the table written by `shortest_distances`."""
    return distances.lookup_distance(shortest_distances(spark, data_dir), DEPOTS[-1])


def negative_cycle_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw graph's vertices that reach a negative cycle, from which a search would never converge."""
    return cycles.find_vertices_reaching_negative_cycles(
        load_raw_edges(spark, data_dir)
    )


def shortest_distances_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute road distances by stopping a search after its first checkpoint and resuming it in a second run."""
    checkpoint_dir = new_scratch_path(spark, "search")
    initial_search = jobs.ResumableSearch(spark, checkpoint_dir)
    initial_search.run(load_road_edges(spark, data_dir), MAIN_DEPOT, max_saves=1)
    saved_distances = initial_search.progress.read().selectExpr(
        "vertex", "distance AS saved_distance"
    )
    resumed_search = jobs.ResumableSearch(spark, checkpoint_dir)
    resumed_search.run(load_road_edges(spark, data_dir), MAIN_DEPOT)
    return (
        resumed_search.distances.read()
        .join(saved_distances, "vertex", "left")
        .select("vertex", "saved_distance", "distance")
    )


def road_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the road distance from the main depot to every vertex by delta-stepping over the stored network."""
    return distances.shortest_distances(
        store_edges(load_road_edges(spark, data_dir)), MAIN_DEPOT
    )


def road_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the road distance from the main depot to one target vertex using bidirectional search."""
    return distances.shortest_distance(
        load_road_edges(spark, data_dir), MAIN_DEPOT, ROAD_TARGET
    )


def network_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the road network into 16 balanced, stored regions and count each vertex's cross-region neighbours."""
    return store_regions(spark, data_dir).vertices().drop("place")


def region_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the road distance from the main depot to every vertex, region by region over the partitioned network."""
    return store_regions(spark, data_dir).distances(MAIN_DEPOT).drop("region")


def hop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hop count from the main depot to every vertex."""
    return distances.hop_counts(load_road_edges(spark, data_dir), MAIN_DEPOT)


def shortest_path_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shortest-path tree rooted at the main depot."""
    return paths.shortest_path_tree(load_road_edges(spark, data_dir), MAIN_DEPOT)


def request_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact road distance for every request."""
    requests = read_table(spark, data_dir, "path_requests")
    return paths.request_distances(load_road_edges(spark, data_dir), requests).select(
        "request_id", "status", "distance"
    )


def request_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a shortest path for every request whose destination is reachable."""
    return paths.request_paths(
        load_road_edges(spark, data_dir), read_table(spark, data_dir, "path_requests")
    )


def edge_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load on each edge when every request takes its shortest path."""
    return paths.edge_loads(
        load_road_edges(spark, data_dir), read_table(spark, data_dir, "path_requests")
    )


def nearest_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the depot with the shortest distance to each vertex."""
    return distances.nearest_depot(load_road_edges(spark, data_dir), DEPOTS)


def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vertices each depot reaches within the cost budget, and where these service areas overlap."""
    return distances.service_areas(
        load_road_edges(spark, data_dir), DEPOTS, SERVICE_BUDGET
    )


def round_trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the round-trip distance between the main depot and every vertex."""
    return distances.round_trip_distances(load_road_edges(spark, data_dir), MAIN_DEPOT)


def closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vertices whose distance from the main depot increases when depot 1, 2 or 3 closes."""
    return distances.closure_impact(
        load_road_edges(spark, data_dir), MAIN_DEPOT, CLOSED_DEPOTS
    )


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's degrees to identify hubs, dead ends and redundant edges."""
    return edges.vertex_degrees(load_road_edges(spark, data_dir))


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the road network."""
    return components.weak_components(load_road_edges(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the road network."""
    return components.strong_components(load_road_edges(spark, data_dir))


def edge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all edge updates into the stored road network and return the resulting edges."""
    edge_store = jobs.StoredLinks(spark, new_scratch_path(spark, "roads"))
    edge_store.load(load_road_edges(spark, data_dir))
    edge_store.apply(read_table(spark, data_dir, "edge_updates"))
    return edge_store.edges()


def distances_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored distances from the main depot before and after incrementally applying all edge updates."""
    distance_store = jobs.StoredDistances(
        spark, new_scratch_path(spark, "roads"), MAIN_DEPOT
    )
    distance_store.load(load_road_edges(spark, data_dir))
    distance_store.apply(read_table(spark, data_dir, "edge_updates"))
    return distance_store.changes_since(0)


def approx_stop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate road distances between the stops of each routing problem, using depots 0 to 7 as landmarks."""
    landmark_index = landmarks.Landmarks.search(
        load_road_edges(spark, data_dir), LANDMARKS
    )
    return landmarks.approx_stop_distances(
        read_table(spark, data_dir, "route_stops"), landmark_index
    )


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices within three hops of each vertex."""
    return centrality.approx_reach(load_road_edges(spark, data_dir))


def approx_mean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vertex's mean distance from all others to identify central depot locations."""
    return centrality.approx_mean_distance(load_road_edges(spark, data_dir))


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vertex's betweenness centrality to identify bottlenecks."""
    return centrality.approx_betweenness(load_road_edges(spark, data_dir))


def learned_distance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict road distances for all requests, using a saved model trained on those with exact distances."""
    requests = read_table(spark, data_dir, "path_requests")
    return landmarks.learn_distances(
        load_road_edges(spark, data_dir),
        requests,
        new_scratch_path(spark, "distance-model"),
    )


def trip_distance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict distances for all trips, using a model trained on those requested before `FORECAST_FROM`.

    Later trips have too many distinct start vertices for an exact search.
    """
    trips = read_table(spark, data_dir, "trip_requests")
    model_dir = new_scratch_path(spark, "trip-model")
    is_held_out = F.col("requested_at") >= FORECAST_FROM
    return landmarks.learn_distances(
        load_road_edges(spark, data_dir), trips, model_dir, held_out=is_held_out
    )
