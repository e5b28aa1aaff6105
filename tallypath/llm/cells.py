"""Coarse k-means clustering of vectors into cells, with an upper bound on a query's score in each cell."""

from typing import NamedTuple

import numpy as np

KMEANS_ITERATIONS = 8
ROWS_PER_CHUNK = 1024
# Tolerance for floating-point error, in radians and relative to the largest possible dot product.
BOUND_TOLERANCE = 1e-6


class Cells(NamedTuple):
    """Each cell's centre, and its members' maximum distance from the centre, angle to the centre and norm."""

    centres: np.ndarray
    radii: np.ndarray
    angles: np.ndarray
    norms: np.ndarray

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the dot product per query and cell: the tighter of the ball and cone bounds."""
        query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
        ball_bound = queries @ self.centres.T + query_norms * self.radii
        query_angles = np.arccos(
            np.clip(
                normalize_vectors(queries) @ normalize_vectors(self.centres).T, -1, 1
            )
        )
        cone_bound = (
            query_norms
            * self.norms
            * np.cos(np.clip(query_angles - self.angles, 0, np.pi / 2))
        )
        return np.minimum(ball_bound, cone_bound) + BOUND_TOLERANCE * query_norms * (
            self.norms + self.radii
        )


def fit_centres(sample: np.ndarray, max_centres: int, seed: int) -> np.ndarray:
    """Fit up to `max_centres` centres with k-means. For the seeding, see Arthur and Vassilvitskii, "k-means++" (2007)."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    rng = np.random.default_rng(seed)
    initial_centres = [sample[0]]
    sq_distances = ((sample - initial_centres[0]) ** 2).sum(axis=1)
    while len(initial_centres) < max_centres and 0 < sq_distances.sum() < np.inf:
        initial_centres.append(
            sample[rng.choice(len(sample), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, ((sample - initial_centres[-1]) ** 2).sum(axis=1)
        )
    centres = np.array(initial_centres)
    for _ in range(KMEANS_ITERATIONS):
        assignments = nearest_centres(sample, centres)
        centres = np.array(
            [
                sample[assignments == cell].mean(axis=0)
                for cell in np.unique(assignments)
            ]
        )
    return centres


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = (centres**2).sum(axis=1) / 2
    return np.concatenate(
        [
            (chunk @ centres.T - half_sq_norms).argmax(axis=1)
            for chunk in split_rows(vectors)
        ]
    )


def compute_extents(vectors: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    """Return each vector's distance and angle to the corresponding row of `centres`, and the vector's norm."""
    angles = np.arccos(
        np.clip(
            (normalize_vectors(vectors) * normalize_vectors(centres)).sum(axis=1), -1, 1
        )
    )
    return [
        np.linalg.norm(vectors - centres, axis=1),
        angles,
        np.linalg.norm(vectors, axis=1),
    ]


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def split_rows(rows: np.ndarray, chunk_size: int = ROWS_PER_CHUNK) -> list[np.ndarray]:
    return np.split(rows, range(chunk_size, len(rows), chunk_size))
