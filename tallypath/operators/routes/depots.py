"""Heuristic route planning through a small set of depots in a road network."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.operators.graph.distances import (
    depot_distances,
    prune_edges_between_depots,
)
from tallypath.operators.graph.paths import request_paths
from tallypath.sources.tables import create_local_table


def plan_road_route(edges: DataFrame, depots: Sequence[str]) -> DataFrame:
    """Plan an open route through the depots present in the graph, returning `(leg, src, dst, distance, path)`.

    The route is no longer than the nearest-neighbour route from any start, and relocating a single depot cannot
    shorten it. The result is empty unless all these depots are mutually reachable.
    """
    edges = prune_edges_between_depots(edges, depots)
    distances_to = dict(
        depot_distances(edges, depots).filter(F.col("vertex").isin(*depots)).collect()
    )
    known_depots = [depot for depot in depots if depot in distances_to]
    distances = {
        (src, dst): distances_to[dst][depots.index(src)]
        for src in known_depots
        for dst in known_depots
    }
    route = (
        _optimize_depot_order(known_depots, distances)
        if known_depots and None not in distances.values()
        else []
    )
    legs = [(leg, *endpoints) for leg, endpoints in enumerate(pairwise(route))]
    requests = create_local_table(
        edges.sparkSession,
        legs,
        "request_id int, start_vertex string, end_vertex string",
    )
    return request_paths(edges, requests).selectExpr(
        "request_id AS leg",
        "path[0] AS src",
        "element_at(path, -1) AS dst",
        "distance",
        "path",
    )


def _optimize_depot_order(
    depots: list[str], distances: dict[tuple[str, str], int]
) -> list[str]:
    def route_length(route: list[str]) -> int:
        return sum(distances[leg] for leg in pairwise(route))

    def build_greedy_route(start: str) -> list[str]:
        route = [start]
        while unvisited := [depot for depot in depots if depot not in route]:
            route.append(min(unvisited, key=lambda depot: distances[route[-1], depot]))
        return route

    def generate_relocations(route: list[str]) -> list[list[str]]:
        removals = [
            (depot, [other for other in route if other != depot]) for depot in route
        ]
        return [
            [*rest[:i], depot, *rest[i:]]
            for depot, rest in removals
            for i in range(len(route))
        ]

    best = min(map(build_greedy_route, depots), key=route_length)
    while (
        candidate := min([best, *generate_relocations(best)], key=route_length)
    ) != best:
        best = candidate
    return best
