"""Vectorized solvers for a batch of equal-sized routing problems, with one row of points `x + yj` per problem.

No distance matrix is built, so memory usage is linear in the number of stops.
"""

from itertools import permutations
from typing import NamedTuple

import numpy as np

from tallypath.functions.geometry import array_distance_micro

INFINITE_DISTANCE = np.iinfo(np.int64).max
MAX_EXACT_STOPS = 8


def path_lengths(points: np.ndarray, order: np.ndarray | None = None) -> np.ndarray:
    path = points if order is None else np.take_along_axis(points, order, axis=1)
    return array_distance_micro(path[:, 1:], path[:, :-1]).sum(axis=1)


def nearest_neighbour(points: np.ndarray) -> np.ndarray:
    """Return the greedy nearest-neighbour order starting at the first point, breaking ties by lowest index."""
    rows = np.arange(len(points))
    order = np.zeros(points.shape, np.intp)
    visited = np.zeros(points.shape, bool)
    for step in range(1, points.shape[1]):
        current = order[:, step - 1]
        visited[rows, current] = True
        order[:, step] = np.where(
            visited,
            INFINITE_DISTANCE,
            array_distance_micro(points, points[rows, current, None]),
        ).argmin(axis=1)
    return order


class SpanningTree(NamedTuple):
    parents: np.ndarray
    weights: np.ndarray
    depth_first: np.ndarray


def spanning_tree(points: np.ndarray) -> SpanningTree:
    """Build a minimum spanning tree with Prim's algorithm. Its depth-first path is at most twice the tree's weight."""
    rows = np.arange(len(points))
    last_added = np.zeros(len(points), np.intp)
    dist_to_tree = np.full(points.shape, INFINITE_DISTANCE)
    parent = np.zeros(points.shape, np.intp)
    dfs_rank = np.full(points.shape, -1)
    dfs_rank[:, 0] = 0
    for _ in range(1, points.shape[1]):
        dist_to_last = array_distance_micro(points, points[rows, last_added, None])
        parent = np.where(
            (dfs_rank < 0) & (dist_to_last < dist_to_tree), last_added[:, None], parent
        )
        dist_to_tree = np.where(
            dfs_rank < 0, np.minimum(dist_to_tree, dist_to_last), INFINITE_DISTANCE
        )
        last_added = dist_to_tree.argmin(axis=1)
        parent_rank = dfs_rank[rows, parent[rows, last_added]]
        dfs_rank += dfs_rank > parent_rank[:, None]
        dfs_rank[rows, last_added] = parent_rank + 1
    return SpanningTree(
        parent,
        array_distance_micro(points, np.take_along_axis(points, parent, axis=1)),
        dfs_rank.argsort(axis=1),
    )


def short_order(points: np.ndarray) -> np.ndarray:
    """Solve small problems exactly; otherwise apply 2-opt to the shorter of the nearest-neighbour and MST orders."""
    if points.shape[1] <= MAX_EXACT_STOPS:
        return _find_best_permutation(points)
    greedy_order = nearest_neighbour(points)
    mst_order = spanning_tree(points).depth_first
    use_greedy = path_lengths(points, greedy_order) <= path_lengths(points, mst_order)
    return two_opt(points, np.where(use_greedy[:, None], greedy_order, mst_order))


def two_opt(points: np.ndarray, order: np.ndarray, unit: int = 1) -> np.ndarray:
    """Improve `order` in place with 2-opt, applying the best reversal at each start position until none helps.

    Each block of `unit` consecutive points stays contiguous.
    """
    positions = np.arange(points.shape[1])
    active_rows = np.arange(len(points))
    while active_rows.size:
        path = np.take_along_axis(points[active_rows], order[active_rows], axis=1)
        changed = np.zeros(active_rows.size, bool)
        for start in positions[:-1:unit]:
            start_point = path[:, start, None]
            end_points = path[:, start + 1 :]
            gain = np.zeros(end_points.shape, np.int64)
            gain[:, :-1] = array_distance_micro(
                end_points[:, :-1], end_points[:, 1:]
            ) - array_distance_micro(start_point, end_points[:, 1:])
            if start:
                dist_from_prev = array_distance_micro(
                    path[:, start - 1, None], path[:, start:]
                )
                gain += dist_from_prev[:, :1] - dist_from_prev[:, 1:]
            gain *= (positions[start + 1 :] + 1) % unit == 0
            has_gain = gain.max(axis=1) > 0
            if has_gain.any():
                end = start + 1 + gain[has_gain].argmax(axis=1)[:, None]
                reversal_idx = np.where(
                    (positions >= start) & (positions <= end),
                    start + end - positions,
                    positions,
                )
                path[has_gain] = np.take_along_axis(
                    path[has_gain], reversal_idx, axis=1
                )
                order[active_rows[has_gain]] = np.take_along_axis(
                    order[active_rows[has_gain]], reversal_idx, axis=1
                )
                changed |= has_gain
        active_rows = active_rows[changed]
    return order


def _find_best_permutation(points: np.ndarray) -> np.ndarray:
    num_stops = points.shape[1]
    orders = np.array(
        [order for order in permutations(range(num_stops)) if order[0] <= order[-1]]
    )
    flat_leg_idx = (orders[:, :-1] * num_stops + orders[:, 1:]).T.copy()
    return orders[
        [
            array_distance_micro(row[:, None], row)
            .take(flat_leg_idx)
            .sum(axis=0)
            .argmin()
            for row in points
        ]
    ]
