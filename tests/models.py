"""Plain Python reference implementations of the operators, written for clarity rather than speed."""

import heapq
import math
from collections import Counter, defaultdict
from itertools import pairwise


def shortest_paths(edges, source):
    """Return `{vertex: (distance, hops, path from the vertex back to the source)}` using Bellman-Ford relaxation."""
    best = {source: (0, 0, (source,))} if source in vertices(edges) else {}
    changed = True
    while changed:
        changed = False
        for src, dst, weight in edges:
            if src in best:
                candidate = (
                    best[src][0] + weight,
                    best[src][1] + 1,
                    (dst, *best[src][2]),
                )
                if dst not in best or candidate < best[dst]:
                    best[dst], changed = candidate, True
    return best


def distances(edges, source):
    return {
        vertex: path_info[0]
        for vertex, path_info in shortest_paths(edges, source).items()
    }


def dijkstra(edges, source):
    """Return `{vertex: (distance, hops)}`. Requires non-negative weights; fast enough for large graphs."""
    adjacency = defaultdict(list)
    best = {}
    queue = [(0, 0, source)]
    for src, dst, weight in edges:
        adjacency[src].append((dst, weight))
    while queue:
        distance, hops, vertex = heapq.heappop(queue)
        if vertex not in best:
            best[vertex] = distance, hops
            for dst, weight in adjacency[vertex]:
                heapq.heappush(queue, (distance + weight, hops + 1, dst))
    return best


def vertices(edges):
    return {vertex for edge in edges for vertex in edge[:2]}


def has_reachable_negative_cycle(edges, source):
    """Return whether distances from `source` still decrease after one relaxation pass per vertex."""
    best = {source: 0}
    for _ in range(len(vertices(edges)) + 1):
        previous = dict(best)
        for src, dst, weight in edges:
            if best.get(src, math.inf) + weight < best.get(dst, math.inf):
                best[dst] = best[src] + weight
        if best == previous:
            return False
    return True


def strongly_connected_components(edges):
    """Return `(vertex, smallest vertex in its component, component size)` for each vertex."""
    reachable = {vertex: set(distances(edges, vertex)) for vertex in vertices(edges)}
    components = {
        vertex: [other for other in reachable[vertex] if vertex in reachable[other]]
        for vertex in reachable
    }
    return sorted(
        (vertex, min(members), len(members)) for vertex, members in components.items()
    )


def brute_force_betweenness(edges):
    """Compute betweenness centrality by enumerating every pair's shortest paths with the fewest hops."""
    scores = dict.fromkeys(vertices(edges), 0.0)
    for source in scores:
        cost = {
            vertex: path_info[:2]
            for vertex, path_info in shortest_paths(edges, source).items()
        }
        paths = {source: [[source]]}
        for vertex in sorted(cost, key=cost.get)[1:]:
            in_edges = [
                (src, weight)
                for src, dst, weight in edges
                if dst == vertex and src in cost
            ]
            predecessors = {
                src
                for src, weight in in_edges
                if (cost[src][0] + weight, cost[src][1] + 1) == cost[vertex]
            }
            paths[vertex] = [
                [*path, vertex]
                for predecessor in predecessors
                for path in paths[predecessor]
            ]
            for inner, count in Counter(
                inner for path in paths[vertex] for inner in path[1:-1]
            ).items():
                scores[inner] += count / len(paths[vertex])
    return scores


def brandes_betweenness(edges):
    """Compute betweenness centrality with Brandes' algorithm, which is fast enough for thousands of vertices."""
    scores, adjacency = Counter(), defaultdict(list)
    for src, dst, weight in apply_edge_updates(edges, []):
        adjacency[src].append((dst, weight * len(edges) + 1))
    for source in list(adjacency):
        cost, path_counts, predecessors, settled, queue = (
            {source: 0},
            {},
            {source: []},
            [],
            [(0, source)],
        )
        while queue:
            distance, vertex = heapq.heappop(queue)
            if vertex not in path_counts:
                path_counts[vertex] = (
                    sum(path_counts[pred] for pred in predecessors[vertex]) or 1
                )
                settled.append(vertex)
                for dst, weight in adjacency[vertex]:
                    if distance + weight < cost.get(dst, math.inf):
                        cost[dst], predecessors[dst] = distance + weight, [vertex]
                        heapq.heappush(queue, (distance + weight, dst))
                    elif distance + weight == cost[dst]:
                        predecessors[dst].append(vertex)
        dependency = dict.fromkeys(settled, 0.0)
        for vertex in settled[:0:-1]:
            scores[vertex] += dependency[vertex]
            for pred in predecessors[vertex]:
                dependency[pred] += (
                    path_counts[pred] / path_counts[vertex] * (1 + dependency[vertex])
                )
    return scores


def apply_edge_updates(edges, updates):
    """Return the edges after applying `(update_id, src, dst, weight, changed_at)` updates in timestamp order."""
    weights_by_edge = defaultdict(list)
    for src, dst, weight in edges:
        weights_by_edge[src, dst].append(weight)
    for _, src, dst, weight, _ in sorted(
        updates, key=lambda update: (update[4], update[0])
    ):
        if src is not None and dst is not None and (weight or 0) >= 0:
            weights_by_edge[src, dst] = [] if weight is None else [weight]
    return [
        (*edge, min(weights)) for edge, weights in weights_by_edge.items() if weights
    ]


def scaled_distance(a, b):
    return math.floor(math.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2) * 1e6 + 0.5)


def route_length(route, coords):
    return sum(scaled_distance(coords[a], coords[b]) for a, b in pairwise(route))


def crossover(parent_a, parent_b, coords):
    child = parent_a[0]
    while len(child) < len(parent_a):
        successors = [
            (parent * 2)[parent.index(child[-1]) + 1] for parent in (parent_a, parent_b)
        ]
        candidates = [city for city in successors if city not in child] or [
            c for c in parent_a if c not in child
        ][:1]
        child += min(
            candidates,
            key=lambda city: scaled_distance(coords[child[-1]], coords[city]),
        )
    return child


def breed(tours, coords, parent_pct=50):
    """Return the next generation without mutation. `tours` must be in id order, and `coords` in alphabet order."""
    ranked = sorted(tours, key=lambda tour: route_length(tour, coords))
    complement_map = str.maketrans(dict(zip(coords, reversed(coords))))
    children = []
    for pair in range(len(tours) * parent_pct // 200):
        child = crossover(ranked[2 * pair], ranked[2 * pair + 1], coords)
        children += [child, child.translate(complement_map)]
    return ranked[: len(tours) - len(children)] + children


def best_tours_per_island(islands, coords, breedings, migrate_every):
    """Return `(island, generation, size, best tour, its length)` rows for an island model with ring migration."""
    rows, ring = [], sorted(islands)
    for generation in range(breedings + 1):
        best = {
            island: min(tours, key=lambda tour: route_length(tour, coords))
            for island, tours in islands.items()
        }
        rows += [
            (island, generation, len(islands[island]), tour, route_length(tour, coords))
            for island, tour in best.items()
        ]
        if generation and generation % migrate_every == 0:
            for position, island in enumerate(ring):
                _, worst_index = max(
                    (route_length(tour, coords), i)
                    for i, tour in enumerate(islands[island])
                )
                islands[island][worst_index] = best[ring[position - 1]]
        islands = {island: breed(tours, coords) for island, tours in islands.items()}
    return sorted(rows)


def two_opt_neighbours(route):
    """Return every route obtained by reversing one segment, ordered by the segment's start and then end index."""
    size = len(route)
    return [
        route[:i] + route[i:j][::-1] + route[j:]
        for i in range(size)
        for j in range(i + 2, size + 1)
    ]


def two_opt(route, coords):
    moves = 0
    while (
        best := min(
            [route, *two_opt_neighbours(route)],
            key=lambda candidate: route_length(candidate, coords),
        )
    ) != route:
        route, moves = best, moves + 1
    return route, moves


def nearest_neighbour_tour(coords, start):
    route = [start]
    while unvisited := sorted(set(coords) - set(route)):
        route.append(
            min(
                unvisited,
                key=lambda stop: scaled_distance(coords[route[-1]], coords[stop]),
            )
        )
    return route


def mst_weight(coords):
    """Return the minimum spanning tree weight using Kruskal's algorithm."""
    component = {stop: {stop} for stop in coords}
    total = 0
    for weight, a, b in sorted(
        (scaled_distance(coords[a], coords[b]), a, b)
        for a in coords
        for b in coords
        if a < b
    ):
        if b not in component[a]:
            total += weight
            component.update(
                dict.fromkeys(component[a] | component[b], component[a] | component[b])
            )
    return total
