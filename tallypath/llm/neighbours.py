"""Maximum inner product search using randomly rotated one-bit quantization.

See Gao and Long, "RaBitQ" (2024). Each vector is assigned to a coarse cell. Its residual from the cell's centroid
is randomly rotated and only the sign bits are stored. Together with three correction scalars, these bits give an
unbiased estimate of any inner product and an error bound.

Each query first probes its highest-scoring cells to set a score threshold, then probes the cells that can still
reach it. Probing scans only the codes. Full vectors are fetched for reranking when their upper bound reaches
the threshold.

Input DataFrames need the columns `vec_id` and `embedding`; other columns are ignored. Rows are skipped if the id
or vector is null, or if the vector is all zeros or contains a null or non-finite value. Duplicate ids are resolved
by keeping the lexicographically smallest vector. Shorter vectors are zero-padded, and vectors longer than
`MAX_WIDTH` are skipped. An empty set of vectors or queries returns no rows.
"""

import math
from dataclasses import dataclass
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallypath.llm.batches import arrow_schema
from tallypath.llm.cells import (
    Cells,
    normalize_vectors,
    compute_extents,
    fit_centres,
    split_rows,
    nearest_centres,
)
from tallypath.operators.ordering import top_k_per_group
from tallypath.runtime.lineage import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
    release,
)

# Limits the size of the rotation matrix, which is generated on the driver and held in memory by every task.
MAX_WIDTH = 4096
WORD_BITS = 64
SAMPLE_ROWS_PER_CELL = 64
INITIAL_PROBE_CELLS = 3
QUERIES_PER_BATCH = 128
# Relative tolerance for floating-point error in the estimates.
ROUNDING_TOLERANCE = 1e-9

TILE_KEYS = ["cell", "block", "lane"]
CODE_SCHEMA = "cell int, digest binary, code array<bigint>, scale double, shift double, error double"
EXTENT_SCHEMA = "radius double, angle double, norm double"
# Each row is either a query with a bitmask over the tile's codes, or a vector to fetch with its bit position.
SHORTLIST_SCHEMA = (
    "cell int, block int, lane int, query_id bigint, query array<double>, bar double, marks binary,"
    " vec_id bigint, position bigint"
)
HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"


class QuantizedVectors(NamedTuple):
    """Sign bits packed into one row of 64-bit words per vector, with each vector's correction scalars."""

    words: np.ndarray
    scale: np.ndarray
    shift: np.ndarray
    error: np.ndarray


class Quantizer(NamedTuple):
    """One-bit quantizer: a centroid and a random rotation with one orthonormal row per dimension and one column per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def random(cls, centre: np.ndarray, min_bits: int, seed: int) -> "Quantizer":
        num_bits = WORD_BITS * math.ceil(max(min_bits, len(centre)) / WORD_BITS)
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, len(centre)))
        )
        return cls(centre, basis.T)

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        """Quantize `vectors`. `centre` may be a single centroid or have one row per vector."""
        num_bits = self.rotation.shape[1]
        residuals = vectors - self.centre
        rotated = residuals @ self.rotation
        squared_norm = (residuals**2).sum(axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norm, l1_norm, out=np.zeros(len(vectors)), where=l1_norm > 0
        )
        error = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norm, 0) / (num_bits - 1)
        )
        return QuantizedVectors(
            np.packbits(rotated > 0, axis=1).view(np.int64),
            scale,
            (residuals * self.centre).sum(axis=1),
            error,
        )

    def estimate(
        self, codes: QuantizedVectors, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated inner products with all `codes` and their standard errors, for one query or one row per query."""
        signs = np.unpackbits(codes.words.view(np.uint8), axis=1) * np.float32(2) - 1
        residuals = queries - self.centre
        norms = np.linalg.norm(residuals, axis=-1, keepdims=True)
        estimates = (
            (normalize_vectors(residuals) @ self.rotation).astype(np.float32) @ signs.T
        ) * codes.scale
        estimates *= norms
        estimates += codes.shift
        estimates += (queries @ self.centre)[..., None]
        return estimates, norms * codes.error


@dataclass(frozen=True)
class CodeIndex:
    """Index that stores each vector with its cell and code in one table. Vectors and codes are read separately."""

    rows: DataFrame
    cells: Cells
    rotation: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        min_bits: int = 256,
        seed: int = 0,
        sample_values: int = 2**22,
    ) -> "CodeIndex":
        """Quantize all vectors to one bit per dimension, padding short ones to `min_bits` for tighter error bounds.

        Centroids are fitted on a sample of at most `sample_values` scalars. Cell bounds are computed over all rows.
        """
        vectors, metrics = materialize_with_metrics(
            _filter_valid_vectors(embeddings),
            size="count(*)",
            width="max(size(vector))",
        )
        centres = _fit_centres_on_sample(
            vectors, metrics["size"], metrics["width"] or 1, sample_values, seed
        )
        rotation = Quantizer.random(centres[0], min_bits, seed).rotation
        schema = f"vec_id bigint, vector array<double>, {CODE_SCHEMA}, {EXTENT_SCHEMA}"
        batch_schema = arrow_schema(schema)

        def encode_batches(batches):
            for batch in batches:
                matrix = _to_matrix(batch["vector"], len(rotation))
                cell_ids = nearest_centres(matrix, centres)
                words, *scalars = Quantizer(centres[cell_ids], rotation).encode(matrix)
                digests = [
                    blake2b(vector.tobytes(), digest_size=16).digest()
                    for vector in matrix
                ]
                encoded_columns = [
                    cell_ids,
                    digests,
                    list(words),
                    *scalars,
                    *compute_extents(matrix, centres[cell_ids]),
                ]
                yield pa.record_batch(
                    [*batch.columns, *encoded_columns], schema=batch_schema
                )

        rows = materialize(vectors.mapInArrow(encode_batches, schema))
        release(vectors)
        max_extents = np.zeros((len(centres), 3))
        for cell, *extent in (
            rows.groupBy("cell").max("radius", "angle", "norm").collect()
        ):
            max_extents[cell] = extent
        return cls(rows, Cells(centres, *max_extents.T), rotation)

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 3.0,
        block_values: int = 2**20,
    ) -> DataFrame:
        """Return `(query_id, rank, vec_id, score)` for each query's top `k` matches, scored by exact inner product.

        Ties go to the smaller id, and a query never matches its own id. A cell is pruned only if none of its vectors
        can be in the top `k`, and a vector only if its estimate falls short by `confidence` standard errors; pass
        `math.inf` for an exact search. To limit skew, a large cell's codes are partitioned into blocks and a hot
        cell's queries into lanes, each of about `block_values` scalars.
        """
        if k < 1 or not confidence > 0:
            raise ValueError(
                "The number of neighbours and the confidence must be positive."
            )
        block_rows = max(1, block_values // len(self.rotation))
        return materialize_with_cleanup(
            lambda: _NeighbourSearch(self, k, confidence, block_rows).run(
                _filter_valid_vectors(queries)
            )
        )


class _NeighbourSearch:
    """Runs a single search. A tile pairs one partition of a cell's codes (block) with one of its queries (lane)."""

    def __init__(self, index: CodeIndex, k: int, confidence: float, block_rows: int):
        self.index = index
        self.k = k
        self.confidence = confidence
        self.block_rows = block_rows
        # Identical vectors tie, so keep only their k + 1 smallest ids. The extra one allows for the query's own id.
        codes = index.rows.select("vec_id", *arrow_schema(CODE_SCHEMA).names)
        self.codes = materialize(
            top_k_per_group(codes, ["digest"], ["vec_id"], k + 1).drop("digest", "rank")
        )
        self.blocks = self._parts_per_cell(self.codes)

    def run(self, queries: DataFrame) -> DataFrame:
        cells = self.index.cells
        width = len(self.index.rotation)

        @F.arrow_udf("array<int>")
        def select_initial_cells(query: pa.Array) -> pa.Array:
            ranked_cells = (
                np.argsort(-rows @ cells.centres.T, axis=1)
                for rows in split_rows(_to_matrix(query, width))
            )
            return pa.array(
                [
                    row
                    for rows in ranked_cells
                    for row in rows[:, :INITIAL_PROBE_CELLS].tolist()
                ],
                pa.list_(pa.int32()),
            )

        @F.arrow_udf("array<int>")
        def select_candidate_cells(query: pa.Array, threshold: pa.Array) -> pa.Array:
            chunks = zip(
                split_rows(_to_matrix(query, width)),
                split_rows(threshold.to_numpy()[:, None]),
            )
            cell_masks = (
                cells.ceilings(rows) >= thresholds for rows, thresholds in chunks
            )
            return pa.array(
                [np.flatnonzero(row) for rows in cell_masks for row in rows],
                pa.list_(pa.int32()),
            )

        initial_probes = materialize(
            queries.toDF("query_id", "query").withColumn(
                "cells", select_initial_cells("query")
            )
        )
        initial_hits = materialize(
            self._best(self._visit(initial_probes.withColumn("bar", F.lit(-math.inf))))
        )
        kth_scores = initial_hits.filter(F.col("rank") == self.k).select(
            "query_id", "score"
        )
        with_thresholds = initial_probes.join(
            kth_scores, "query_id", "left"
        ).withColumn("bar", F.coalesce("score", F.lit(-math.inf)))
        remaining_probes = materialize(
            with_thresholds.withColumn(
                "cells", F.array_except(select_candidate_cells("query", "bar"), "cells")
            )
        )
        return self._best(
            self._visit(remaining_probes).unionByName(initial_hits.drop("rank"))
        )

    def _visit(self, probes: DataFrame) -> DataFrame:
        """Probe each query's `cells` and return every tile's top exact hits that reach the score threshold `bar`."""
        centres = self.index.cells.centres
        rotation = self.index.rotation
        k = self.k
        confidence = self.confidence
        shortlist_schema = arrow_schema(SHORTLIST_SCHEMA)
        hit_schema = arrow_schema(HIT_SCHEMA)

        def shortlist_tile(
            tile_key: tuple, queries: pa.Table, codes: pa.Table
        ) -> pa.Table:
            tables = [shortlist_schema.empty_table()]
            if queries.num_rows and codes.num_rows:
                for table in _shortlist_candidates(
                    Quantizer(centres[tile_key[0].as_py()], rotation),
                    queries,
                    codes,
                    k,
                    confidence,
                ):
                    tables.append(
                        table.cast(
                            pa.schema(map(shortlist_schema.field, table.column_names))
                        )
                    )
            return pa.concat_tables(tables, promote_options="default")

        def rerank_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            columns = zip(*_rerank_exact(queries, candidates, len(rotation), k))
            return pa.table(list(map(np.concatenate, columns)), schema=hit_schema)

        cell_probes = probes.select(
            "query_id", "query", "bar", F.explode("cells").alias("cell")
        )
        num_lanes = self._parts_per_cell(cell_probes)
        tiles = _tiled(
            cell_probes, "query_id", "lane", num_lanes, "block", self.blocks
        ).cogroup(_tiled(self.codes, "vec_id", "block", self.blocks, "lane", num_lanes))
        shortlist = materialize(tiles.applyInArrow(shortlist_tile, SHORTLIST_SCHEMA))
        query_masks = shortlist.filter("query_id IS NOT NULL").drop(
            "vec_id", "position"
        )
        candidate_ids = shortlist.filter("vec_id IS NOT NULL").select(
            *(F.col(name).alias(name) for name in [*TILE_KEYS, "vec_id", "position"])
        )
        candidates = candidate_ids.join(
            self.index.rows.select("vec_id", "vector"), "vec_id"
        )
        return (
            query_masks.groupBy(*TILE_KEYS)
            .cogroup(candidates.groupBy(*TILE_KEYS))
            .applyInArrow(rerank_tile, HIT_SCHEMA)
        )

    def _best(self, hits: DataFrame) -> DataFrame:
        top_hits = top_k_per_group(
            hits, ["query_id"], [F.desc("score"), "vec_id"], self.k
        )
        return top_hits.select("query_id", "rank", "vec_id", "score")

    def _parts_per_cell(self, rows: DataFrame) -> Column:
        """Return an expression that maps `cell` to the number of partitions needed for its `rows`."""
        partition_counts = np.ones(len(self.index.cells.centres), np.int32)
        for cell, row_count in rows.groupBy("cell").count().collect():
            partition_counts[cell] = math.ceil(row_count / self.block_rows)
        return F.lit(partition_counts)[F.col("cell")]


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return top_k_per_group(
        valid_vectors.filter(F.size("vector") <= MAX_WIDTH), ["vec_id"], ["vector"], 1
    ).drop("rank")


def _fit_centres_on_sample(
    vectors: DataFrame, size: int, width: int, sample_values: int, seed: int
) -> np.ndarray:
    """Fit centroids on a sample. Their number grows with the square root of `size`, limited by the sample size."""
    target_rows = SAMPLE_ROWS_PER_CELL * math.ceil(math.sqrt(size) / 4)
    sample_rows = max(1, min(target_rows, sample_values // width))
    sampled_vectors = vectors.filter(
        F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(max(1, size))) < sample_rows
    )
    sample = sampled_vectors.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()
    return fit_centres(
        _to_matrix(sample["vector"], width),
        math.ceil(sample_rows / SAMPLE_ROWS_PER_CELL),
        seed,
    )


def _tiled(
    rows: DataFrame,
    key: str,
    own: str,
    own_partitions: Column,
    other: str,
    other_partitions: Column,
) -> GroupedData:
    """Group rows by tile, hash-partitioning each cell along `own` and replicating to every `other` partition."""
    partitioned = rows.withColumn(own, F.pmod(F.hash(key), own_partitions))
    return partitioned.withColumn(
        other, F.explode(F.sequence(F.lit(0), other_partitions - 1))
    ).groupBy(*TILE_KEYS)


def _shortlist_candidates(
    quantizer: Quantizer, probes: pa.Table, stored: pa.Table, k: int, confidence: float
) -> list[pa.Table]:
    """Return a tile's queries with a bitmask (`marks`) of top-k candidates, and those candidates' ids and positions."""
    vec_ids = stored["vec_id"].to_numpy()
    words = (
        stored["code"].combine_chunks().flatten().to_numpy().reshape(len(vec_ids), -1)
    )
    codes = QuantizedVectors(
        words, *(stored[name].to_numpy() for name in QuantizedVectors._fields[1:])
    )
    columns = (
        probes["query_id"].to_numpy(),
        _to_matrix(probes["query"], len(quantizer.centre)),
        probes["bar"].to_numpy(),
    )
    bitmasks = []
    for query_ids, queries, thresholds in zip(
        *(split_rows(column, QUERIES_PER_BATCH) for column in columns)
    ):
        is_candidate = query_ids[:, None] != vec_ids
        if confidence < math.inf:
            estimates, margins = quantizer.estimate(codes, queries)
            margins *= confidence
            if len(vec_ids) > k:
                thresholds = np.maximum(
                    thresholds,
                    np.partition(estimates - margins, -k - 1, axis=1)[:, -k - 1],
                )
            is_candidate &= (
                estimates + margins
                >= (thresholds - ROUNDING_TOLERANCE * np.abs(thresholds))[:, None]
            )
        bitmasks.append(np.packbits(is_candidate, axis=1))
    bitmasks = np.concatenate(bitmasks)
    positions = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bitmasks)))
    return [
        probes.append_column(
            "marks", pa.array(map(bytes, bitmasks), pa.binary())
        ).filter(bitmasks.any(axis=1)),
        stored.select([*TILE_KEYS, "vec_id"])
        .take(positions)
        .append_column("position", pa.array(positions)),
    ]


def _rerank_exact(probes: pa.Table, candidates: pa.Table, width: int, k: int):
    """Yield `(query_id, vec_id, score)` arrays for each query's top `k` shortlisted candidates by exact score."""
    vec_ids = candidates["vec_id"].to_numpy()
    positions = candidates["position"].to_numpy()
    vectors = _to_matrix(candidates["vector"], width)
    query_columns = probes.select(["query_id", "bar", "marks"]).to_pydict()
    for query, query_id, threshold, bitmask in zip(
        _to_matrix(probes["query"], width), *query_columns.values()
    ):
        candidate_indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmask, np.uint8))[positions]
        )
        # Unlike matrix multiplication, this gives identical vectors exactly the same score.
        scores = (vectors[candidate_indices] * query).sum(axis=1)
        top_indices = np.lexsort((vec_ids[candidate_indices], -scores))[
            : min(k, np.count_nonzero(scores >= threshold))
        ]
        yield np.full(len(top_indices), query_id), vec_ids[
            candidate_indices[top_indices]
        ], scores[top_indices]


def _to_matrix(vectors: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to `width`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
