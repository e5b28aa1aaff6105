"""K-means clustering of documents by keyword profile.

Sums use fixed-point arithmetic and the initial centroids are sampled by hash, so the result does not
depend on partitioning or task completion order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import with_global_rank
from tallypath.operators.text.index import Keywords, keyword_counts
from tallypath.runtime.lineage import checkpoint_with_metrics

FIXED_POINT_SCALE = 2**40
SEED_CANDIDATES_PER_CLUSTER = 16
MAX_MODEL_CELLS = 10_000_000
MAX_ITERATIONS = 300


def cluster_documents(
    lines: DataFrame, keywords: Keywords, k: int = 8, tolerance: float = 0.02
) -> DataFrame:
    """Return `(doc, hits, cluster, distance)` for every document that contains a keyword.

    Profiles are L2-normalized, and `distance` is measured to the mean of the document's cluster. Iteration
    stops when the fraction of documents closer to another cluster's mean is at most `tolerance`. All `k`
    clusters are non-empty if there are at least `k` distinct profiles.
    """
    indexed_counts = Lookup(
        with_global_rank(keywords.table, ["keyword"], "axis"), "keyword"
    ).join(keyword_counts(lines, keywords))
    profiles, metrics = checkpoint_with_metrics(
        indexed_counts.groupBy("doc")
        .agg(
            F.sum("n").alias("hits"),
            F.sort_array(F.collect_list(F.struct("axis", "n"))).alias("entries"),
        )
        .selectExpr(
            "doc",
            "hits",
            "entries.axis AS axes",
            "transform(entries, e -> e.n / hits) AS shares",
        ),
        docs="count(*)",
        width="max(array_max(axes)) + 1",
    )
    if not metrics["docs"]:
        return profiles.selectExpr("doc", "hits", "0 AS cluster", "0D AS distance")
    if k * metrics["width"] > MAX_MODEL_CELLS:
        raise ValueError(
            f"{k} means over {metrics['width']} keywords are too large to send to every task."
        )

    centroids = prev_centroids = _seeds(profiles, k, metrics["width"])
    centroids_are_means = False
    for _ in range(MAX_ITERATIONS):
        sums, sizes, n_reassigned = _compute_cluster_stats(
            profiles, centroids, prev_centroids
        )
        if centroids_are_means and n_reassigned <= tolerance * metrics["docs"]:
            return _assign_clusters(profiles, prev_centroids, centroids).select(
                "doc", "hits", "cluster", "distance"
            )
        prev_centroids = centroids
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
        centroids_are_means = sizes.all()
        if not centroids_are_means:
            candidates = (
                _assign_clusters(profiles, centroids, centroids)
                .select("axes", "shares", "distance")
                .distinct()
            )
            farthest = candidates.orderBy(F.desc("distance"), "axes", "shares").limit(
                int((sizes == 0).sum())
            )
            centroids = np.vstack(
                [centroids, _to_dense_matrix(farthest, metrics["width"])]
            )
    raise RuntimeError(f"The clusters did not settle in {MAX_ITERATIONS} passes.")


@dataclass
class _UnitVectors:
    """A batch of L2-normalized profiles in sparse coordinate (COO) format."""

    row: np.ndarray
    axis: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_UnitVectors":
        row = batch["axes"].value_parent_indices().to_numpy()
        shares = batch["shares"].flatten().to_numpy()
        return cls(
            row,
            batch["axes"].flatten().to_numpy(),
            shares / np.sqrt(np.bincount(row, shares**2))[row],
        )

    def squared_distances(self, centroids: np.ndarray) -> np.ndarray:
        """Return squared Euclidean distances, with one row per centroid and one column per profile."""
        return np.array(
            [
                np.bincount(self.row, self.value * (self.value - 2 * c[self.axis]))
                + (c * c).sum()
                for c in centroids
            ]
        )

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        return self.squared_distances(centroids).argmin(axis=0)


def _to_dense_matrix(sampled_profiles: DataFrame, width: int) -> np.ndarray:
    (batch,) = sampled_profiles.toArrow().combine_chunks().to_batches()
    vectors = _UnitVectors.of(batch)
    matrix = np.zeros((batch.num_rows, width))
    matrix[vectors.row, vectors.axis] = vectors.value
    return matrix


def _seeds(profiles: DataFrame, k: int, width: int) -> np.ndarray:
    """Select up to `k` distinct profiles as initial centroids.

    Each is chosen greedily to minimize the total cosine distance from a small sample to its nearest seeds.
    """
    distinct_profiles = profiles.select("axes", "shares").distinct()
    hash_ordered = distinct_profiles.orderBy(
        F.xxhash64("axes", "shares"), "axes", "shares"
    )
    sample = _to_dense_matrix(
        hash_ordered.limit(k * SEED_CANDIDATES_PER_CLUSTER), width
    )
    distances = 1 - sample @ sample.T
    seed_indices = []
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(k, len(sample))):
        costs = np.minimum(distances, min_distances).sum(axis=1)
        costs[seed_indices] = np.inf
        seed_indices.append(costs.argmin())
        min_distances = np.minimum(min_distances, distances[seed_indices[-1]])
    return sample[seed_indices]


def _compute_cluster_stats(
    profiles: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each cluster's vector sum and size, and the number of profiles reassigned since `prev_centroids`."""
    k = len(centroids)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _UnitVectors.of(batch)
            labels = vectors.nearest(centroids)
            sums = np.zeros(centroids.shape, np.int64)
            np.add.at(
                sums,
                (labels[vectors.row], vectors.axis),
                np.rint(vectors.value * FIXED_POINT_SCALE).astype(np.int64),
            )
            n_reassigned = np.count_nonzero(labels != vectors.nearest(prev_centroids))
            cells = np.concatenate(
                [sums.ravel(), np.bincount(labels, minlength=k), [n_reassigned]]
            )
            yield pa.record_batch(
                {"cell": np.flatnonzero(cells), "amount": cells[cells != 0]}
            )

    partial_sums = profiles.select("axes", "shares").mapInArrow(
        aggregate_batches, "cell bigint, amount bigint"
    )
    totals = np.zeros(centroids.size + k + 1)
    for cell, amount in (
        partial_sums.groupBy("cell")
        .agg(F.expr("double(sum(cast(amount AS decimal(28))))"))
        .collect()
    ):
        totals[cell] = amount
    return (
        totals[: centroids.size].reshape(centroids.shape) / FIXED_POINT_SCALE,
        totals[centroids.size : -1],
        int(totals[-1]),
    )


def _assign_clusters(
    profiles: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add the `cluster` of the nearest centroid and the `distance` to that cluster's mean."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _UnitVectors.of(batch)
            labels = vectors.nearest(centroids)
            squared_distances = vectors.squared_distances(means)[
                labels, np.arange(batch.num_rows)
            ]
            labelled = batch.append_column("cluster", pa.array(labels, pa.int32()))
            yield labelled.append_column(
                "distance", pa.array(np.sqrt(squared_distances.clip(0)))
            )

    return profiles.mapInArrow(
        assign_batches, f"{profiles.schema.toDDL()}, cluster int, distance double"
    )
