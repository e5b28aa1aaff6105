"""Operations that are sequential within a tour, vectorized over a batch with one row of city indices per tour."""

import numpy as np

# Approximate chunk size (tours x cities) at which the working arrays still fit in the CPU cache.
MAX_CELLS_PER_CHUNK = 50_000


def legs(tours: np.ndarray, distance_matrix: np.ndarray) -> np.ndarray:
    """Return the distances between consecutive cities of each tour, with no return leg to the start."""
    return distance_matrix.take(
        tours[:, :-1].astype(np.intp) * len(distance_matrix) + tours[:, 1:]
    )


def lengths(tours: np.ndarray, distance_matrix: np.ndarray) -> np.ndarray:
    """Return the length of each tour as the sum of its `legs`."""
    return np.concatenate(
        [
            legs(chunk, distance_matrix).sum(axis=1)
            for chunk in _split_into_chunks(tours)
        ]
    )


def crossover(
    parent_a: np.ndarray, parent_b: np.ndarray, distance_matrix: np.ndarray
) -> np.ndarray:
    """Build one child per parent pair by greedy crossover, taking the nearer unvisited successor from either parent.

    The child starts at the first city of `parent_a`, and ties favour `parent_a`. If both successors are visited, it
    falls back to the first unvisited city of `parent_a`. A parent's last city wraps around to its first.
    """
    children = []
    for parents in zip(_split_into_chunks(parent_a), _split_into_chunks(parent_b)):
        closed_legs = (
            legs(np.hstack([parent, parent[:, :1]]), distance_matrix)
            for parent in parents
        )
        children.append(crossover_from_leg_distances(*parents, *closed_legs))
    return np.concatenate(children)


def crossover_from_leg_distances(
    parent_a: np.ndarray, parent_b: np.ndarray, legs_a: np.ndarray, legs_b: np.ndarray
) -> np.ndarray:
    """Run `crossover` using only the distance from each city to its successor in each parent."""
    if not len(parent_a):
        return parent_a
    # Address cities by their flat index in `parent_a`, so each has a fixed preferred and fallback successor.
    flat_idx = np.arange(parent_a.size).reshape(parent_a.shape)
    row_offsets = flat_idx[:, :1]
    city_to_idx = np.empty(parent_a.size, np.intp)
    city_to_idx[row_offsets + parent_a] = flat_idx
    parent_b_idx = city_to_idx[row_offsets + parent_b]
    successor_a = np.roll(flat_idx, -1, axis=1).ravel()
    successor_b = np.empty(parent_a.size, np.intp)
    successor_b[parent_b_idx] = np.roll(parent_b_idx, -1, axis=1)
    idx_to_city = parent_a.ravel()
    prefer_b = np.empty(parent_a.size, bool)
    prefer_b[parent_b_idx] = legs_b < legs_a.take(parent_b_idx)
    nearer = np.where(prefer_b, successor_b, successor_a)
    farther = np.where(prefer_b, successor_a, successor_b)

    unvisited = np.ones(parent_a.size, bool)
    path = [row_offsets.ravel()]
    for _ in range(parent_a.shape[1] - 1):
        unvisited[path[-1]] = False
        next_idx = np.where(
            unvisited[nearer[path[-1]]], nearer[path[-1]], farther[path[-1]]
        )
        fallback_rows = np.flatnonzero(~unvisited[next_idx])
        next_idx[fallback_rows] = path[0][fallback_rows] + unvisited.reshape(
            parent_a.shape
        )[fallback_rows].argmax(axis=1)
        path.append(next_idx)
    return idx_to_city[np.stack(path, axis=1)]


def apply_swap_mutation(
    tours: np.ndarray, hashes: np.ndarray, rate_pct: int
) -> np.ndarray:
    """Swap two positions in about `rate_pct` percent of the tours, selected by `hashes`. The positions may be equal."""
    num_cities = tours.shape[1]
    draws = hashes % (100 * num_cities * num_cities)
    rows = np.flatnonzero(draws % 100 < rate_pct)
    second_pos, first_pos = np.divmod(draws[rows] // 100, num_cities)
    mutated = tours.copy()
    mutated[rows, first_pos], mutated[rows, second_pos] = (
        tours[rows, second_pos],
        tours[rows, first_pos],
    )
    return mutated


def steepest_two_opt(
    tours: np.ndarray, distance_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run best-improvement 2-opt to a local optimum; return the tours and move counts. Ties go to the earliest move."""
    num_tours, num_cities = tours.shape
    # Pad both ends with a dummy city at zero distance from all others, so the endpoints need no special handling.
    padded_matrix = np.pad(distance_matrix, (0, 1)).astype(
        np.int32 if distance_matrix.max() < 2**30 else np.int64
    )
    padded_tours = np.pad(
        tours.T.astype(np.intp), ((1, 1), (0, 0)), constant_values=len(distance_matrix)
    )
    positions = np.arange(num_cities + 2)[:, None]
    move_counts = np.zeros(num_tours, np.int32)
    active_tours = np.arange(num_tours if num_cities > 1 else 0)
    while active_tours.size:
        routes = np.ascontiguousarray(padded_tours[:, active_tours])
        row_offsets = routes * len(padded_matrix)
        tour_idx = np.arange(active_tours.size)
        leg_dist = padded_matrix.take(row_offsets[:-1] + routes[1:])
        best_gains = []
        new_right_dist = padded_matrix.take(row_offsets[0] + routes[2:])
        for cut in range(num_cities - 1):
            new_left_dist = new_right_dist[:-1]
            new_right_dist = padded_matrix.take(
                row_offsets[cut + 1] + routes[cut + 3 :]
            )
            best_gains.append(
                leg_dist[cut]
                + (leg_dist[cut + 2 :] - new_left_dist - new_right_dist).max(axis=0)
            )
        left = np.argmax(best_gains, axis=0)
        gain = (
            leg_dist[left, tour_idx]
            + leg_dist
            - padded_matrix.take(row_offsets[left, tour_idx] + routes[:-1])
        )
        gain = np.where(
            positions[:-1] > left + 1,
            gain - padded_matrix.take(row_offsets[left + 1, tour_idx] + routes[1:]),
            0,
        )
        right = gain.argmax(axis=0)
        has_gain = gain.max(axis=0) > 0
        reversal_idx = np.where(
            has_gain & (positions > left) & (positions <= right),
            left + 1 + right - positions,
            positions,
        )
        padded_tours[:, active_tours] = routes[reversal_idx, tour_idx]
        active_tours = active_tours[has_gain]
        move_counts[active_tours] += 1
    return padded_tours[1:-1].T.astype(tours.dtype), move_counts


def sample_random_walks(affinity: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Sample one tour per row of uniform `draws`, with a random start and transitions weighted by `affinity`."""
    rows = np.arange(len(draws))
    unvisited = weights = np.ones(draws.shape)
    tours = np.empty(unvisited.shape, np.uint8)
    for step, draw in enumerate(draws.T):
        cum_weights = (weights * unvisited).cumsum(axis=1)
        tours[:, step] = city = (
            cum_weights > (draw * cum_weights[:, -1])[:, None]
        ).argmax(axis=1)
        unvisited[rows, city] = 0
        weights = affinity[city]
    return tours


def _split_into_chunks(tours: np.ndarray) -> list[np.ndarray]:
    return np.array_split(tours, tours.size // MAX_CELLS_PER_CHUNK + 1)
