"""PCA whitening of embeddings along their leading principal components.

Inputs have the columns `vec_id` and `embedding`; other columns are ignored. A row is skipped if its vector is null,
contains a null or non-finite entry, or is longer than `max_width`. Shorter vectors are treated as zero-padded.
Entries are quantized (scaled, clamped to +/-2^61 and floored to integers) so that sums are exact and
near-identical vectors are deduplicated.

Tasks aggregate the vectors into sums and a covariance matrix. Only these are collected to the driver, which
computes the leading eigenpairs by spectrum slicing.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.llm.batches import arrow_schema
from tallypath.llm.spectrum import leading_eigenpairs
from tallypath.runtime.lineage import materialize_with_metrics, release

MAX_ENTRY = 2**61
PRODUCT_SCHEMA = "cell int, product double"
WHITENED_SCHEMA = "vec_id bigint, deviation bigint, whitened array<double>"


class ExactMean(NamedTuple):
    """Exact mean of `n` integer vectors whose element-wise sum is `n * whole + remainder`."""

    n: int
    whole: np.ndarray
    remainder: np.ndarray

    def offsets(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the mean-centered vectors as the rows of a matrix."""
        return self._less_whole(vectors) - self.remainder / max(self.n, 1)

    def deviations(self, vectors: pa.ListArray) -> pa.Array:
        """Return the exact squared norm of `n` times each centered vector, or null on int64 overflow."""
        int_squared_norms = (
            (self.n * self._less_whole(vectors) - self.remainder) ** 2
        ).sum(axis=1)
        approx_squared_norms = ((self.n * self.offsets(vectors)) ** 2).sum(axis=1)
        return pa.array(
            int_squared_norms,
            mask=(int_squared_norms < 0) | (approx_squared_norms > 1.5 * 2**63),
        )

    def _less_whole(self, vectors: pa.ListArray) -> np.ndarray:
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros(
            (len(lengths), lengths.max(initial=len(self.whole))), np.int64
        )
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix[:, : len(self.whole)] - self.whole


@dataclass(frozen=True)
class Whitening:
    """Fitted whitening model. The rows of `axes` are unit covariance eigenvectors, ordered by descending `variances`.

    `explained` is each component's explained variance ratio. `identity_error` is the largest absolute difference
    between the measured covariance of the whitened vectors and the identity matrix.
    """

    scale: int
    max_width: int
    centre: ExactMean
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        components: int,
        scale: int = 256,
        max_width: int = 2048,
    ) -> "Whitening":
        """Fit the leading `components` to the distinct quantized vectors, using the population covariance.

        Duplicate vectors and rows count once. A zero-variance direction cannot be whitened, so fewer components
        are returned if the vectors span fewer dimensions, and none for a single vector or empty input. Repeated
        eigenvalues get orthogonal axes. `max_width` bounds the size of the covariance matrix.
        """
        distinct_vectors = (
            _to_integer_vectors(embeddings, scale, max_width)
            .select("vector")
            .distinct()
        )
        vectors, metrics = materialize_with_metrics(distinct_vectors, n="count(*)")
        entries = vectors.select(F.posexplode("vector"))
        sums = sorted(
            entries.groupBy("pos")
            .agg(F.sum(F.col("col").cast("decimal(28)")))
            .collect()
        )
        mean_parts = np.array(
            [divmod(int(total), metrics["n"]) for _, total in sums], np.int64
        ).reshape(-1, 2)
        mean = ExactMean(metrics["n"], *mean_parts.T)

        covariance = _mean_outer_product(vectors, mean.offsets, len(sums), mean.n)
        variances, axes = leading_eigenpairs(covariance, components)
        projection = axes.T / np.sqrt(variances)
        whitened_covariance = _mean_outer_product(
            vectors, lambda batch: mean.offsets(batch) @ projection, len(axes), mean.n
        )
        release(vectors)
        identity_error = float(
            np.abs(whitened_covariance - np.eye(len(axes))).max(initial=0)
        )
        return cls(
            scale,
            max_width,
            mean,
            axes,
            variances,
            variances / np.trace(covariance),
            identity_error,
        )

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Return `(vec_id, deviation, whitened)` for every valid row, including duplicates, without a shuffle.

        See `ExactMean.deviations` for `deviation`. Entries beyond the length of the longest fitted vector are ignored.
        """
        mean = self.centre
        projection = self.axes.T / np.sqrt(self.variances)
        output_schema = arrow_schema(WHITENED_SCHEMA)

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                projected = mean.offsets(batch["vector"]) @ projection
                whitened = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * projection.shape[1], projected.ravel()
                )
                yield pa.record_batch(
                    [batch["vec_id"], mean.deviations(batch["vector"]), whitened],
                    schema=output_schema,
                )

        return _to_integer_vectors(embeddings, self.scale, self.max_width).mapInArrow(
            whiten, WHITENED_SCHEMA
        )


def _to_integer_vectors(embeddings: DataFrame, scale: int, max_width: int) -> DataFrame:
    """Quantize valid embeddings to `(vec_id, vector)`, trimming trailing zeros so padding does not affect equality."""
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    valid_vectors = vectors.filter(
        F.forall("vector", lambda entry: F.abs(entry) < math.inf)
        & (F.size("vector") <= max_width)
    )
    quantize_expr = f"transform(vector, entry -> floor(greatest(least({scale} * entry, {MAX_ENTRY}D), -{MAX_ENTRY}D)))"
    trim_expr = "slice(vector, 1, coalesce(array_max(transform(vector, (entry, at) -> if(entry = 0, 0, at + 1))), 0))"
    return valid_vectors.withColumn("vector", F.expr(quantize_expr)).withColumn(
        "vector", F.expr(trim_expr)
    )


def _mean_outer_product(
    vectors: DataFrame,
    to_matrix: Callable[[pa.ListArray], np.ndarray],
    width: int,
    n: int,
) -> np.ndarray:
    """Compute the mean outer product of the `n` rows that `to_matrix` produces from `vectors`.

    Each task emits only the upper triangle of its partial sum.
    """

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((width, width))
        for batch in batches:
            matrix = to_matrix(batch["vector"])
            partial_sum += matrix.T @ matrix
        flat_indices = np.flatnonzero(np.triu(partial_sum))
        yield pa.record_batch(
            {
                "cell": flat_indices.astype(np.int32),
                "product": partial_sum.flat[flat_indices],
            }
        )

    cell_sums = (
        vectors.mapInArrow(sum_outer_products, PRODUCT_SCHEMA)
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    upper = np.zeros((width, width))
    upper.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy() / n
    return upper + np.triu(upper, 1).T
