"""Sharded term lookups against a table that grows with the corpus and so cannot be broadcast.

Texts are encoded within their partitions, in shards of a few megabytes. Only each shard's distinct terms and the
lookup results are shuffled. Each term is looked up once per shard, regardless of its frequency.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from tallypath.llm.batches import arrow_schema, run_bounds, slice_text_batches
from tallypath.llm.columns import text_or_empty, unnest_columns
from tallypath.runtime.lineage import (
    checkpoint_and_clean_shuffle,
    materialize_bucketed,
    release,
)
from tallypath.runtime.sizing import get_shuffle_partitions

SHARD_BYTES = 12 * 1024**2
# Only terms with at least this share of all occurrences are broadcast. Unlike a fixed number of terms, this covers
# the same fraction of the text at any corpus size, so the remaining lookups scale linearly with the corpus.
MIN_BROADCAST_SHARE = 2e-7
# Longer terms are always looked up, which bounds the broadcast size in bytes.
MAX_BROADCAST_TERM_BYTES = 64

# One materialized shard, as a mapping from column name to value.
Shard = Mapping[str, pa.Scalar]


class Csr(NamedTuple):
    """A compressed sparse row (CSR) matrix. Row `i` starts at offset `indptr[i]` of `indices` and `counts`."""

    indptr: np.ndarray
    indices: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, bounds: np.ndarray) -> "Csr":
        """Build a matrix whose row `i` counts the column ids `ids[bounds[i] : bounds[i + 1]]`, in ascending order."""
        row_keys = np.arange(len(bounds)) << 32
        cell_keys = np.sort(np.repeat(row_keys[:-1], np.diff(bounds)) | ids)
        cell_bounds = run_bounds(cell_keys)
        cell_keys = cell_keys[cell_bounds[:-1]]
        return cls(
            np.searchsorted(cell_keys, row_keys),
            cell_keys.astype(np.int32),
            np.diff(cell_bounds).astype(np.int32),
        )

    @classmethod
    def unpacked(cls, packed: pa.BinaryScalar) -> "Csr":
        values = np.frombuffer(packed.as_buffer(), np.int32)
        return cls(values[1 : values[0] + 1], *values[values[0] + 1 :].reshape(2, -1))

    def packed(self) -> bytes:
        """Serialize to a single binary value, which Spark stores without per-element overhead."""
        return np.concatenate([[len(self.indptr)], *self], dtype=np.int32).tobytes()

    def only(self, column_mask: np.ndarray) -> "Csr":
        """Select the columns where `column_mask` is true and reindex them from 0."""
        selected = np.flatnonzero(column_mask[self.indices])
        return Csr(
            np.searchsorted(selected, self.indptr),
            (np.cumsum(column_mask) - 1)[self.indices[selected]],
            self.counts[selected],
        )

    def dot(self, values: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `values`, which has one entry per column."""
        is_nonempty = np.diff(self.indptr) > 0
        sums = np.zeros(len(is_nonempty), values.dtype)
        sums[is_nonempty] = np.add.reduceat(
            self.counts * values[self.indices], self.indptr[:-1][is_nonempty]
        )
        return sums


class ShardedCorpus:
    """The texts of `docs`, encoded and materialized in shards of about `shard_bytes`. Texts are never split.

    `encode_fn` maps an array of texts to one value for each column of `schema`, which must include the array
    `terms`. The `rows` column holds each text's `doc_id` and `passthrough_cols`.
    """

    def __init__(
        self,
        docs: DataFrame,
        passthrough_cols: Sequence[str],
        encode_fn: Callable[[pa.Array], Sequence],
        schema: str,
        shard_bytes: int = SHARD_BYTES,
    ):
        source = docs.select(
            F.struct("doc_id", *passthrough_cols).alias("row"), _valid_utf8_text()
        )
        shard_schema = StructType(
            [
                StructField("rows", ArrayType(source.schema["row"].dataType)),
                *StructType.fromDDL(schema),
            ]
        )
        pa_schema = to_arrow_schema(shard_schema.toNullable())

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches, shard_bytes):
                yield _to_single_row_batch(
                    [batch["row"], *encode_fn(batch["text"])], pa_schema
                )

        shards = source.mapInArrow(
            encode_partition, shard_schema.toNullable()
        ).withColumn("shard", F.monotonically_increasing_id())
        self._saved = materialize_bucketed(
            shards, "shard", get_shuffle_partitions(docs.sparkSession)
        )
        self.terms = self._saved.select(
            "shard", F.posexplode("terms").alias("place", "term")
        )

    def per_shard(
        self,
        lookup_results: DataFrame,
        func: Callable[[Shard, pa.Table], Sequence],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each shard and its `lookup_results`, returning the shard's `rows` with the output values."""
        output_schema = StructType(
            [self._saved.schema["rows"], *StructType.fromDDL(schema)]
        )
        pa_schema = to_arrow_schema(output_schema)

        def build_shard_row(shard: Shard, shard_results: pa.Table) -> pa.RecordBatch:
            return _to_single_row_batch(
                [shard["rows"].values, *func(shard, shard_results)], pa_schema
            )

        return self._meet(lookup_results, build_shard_row, output_schema)

    def per_text(
        self,
        lookup_results: DataFrame,
        func: Callable[[Shard, pa.Table], Sequence],
        schema: str,
    ) -> DataFrame:
        """Like `per_shard`, but return one row per text. Checkpoints the result and releases the shards."""
        row_field = StructField("row", self._saved.schema["rows"].dataType.elementType)
        output_schema = StructType([row_field, *StructType.fromDDL(schema)])
        pa_schema = to_arrow_schema(output_schema)

        def build_text_rows(shard: Shard, shard_results: pa.Table) -> pa.RecordBatch:
            return pa.record_batch(
                [shard["rows"].values, *func(shard, shard_results)], schema=pa_schema
            )

        checkpointed = checkpoint_and_clean_shuffle(
            self._meet(lookup_results, build_text_rows, output_schema)
        )
        release(self._saved)
        return unnest_columns(
            checkpointed, **{name: F.col(name) for name in output_schema.names[1:]}
        )

    def _meet(
        self, lookup_results: DataFrame, func: Callable, output_schema: StructType
    ) -> DataFrame:
        def apply_to_shard(shard: pa.Table, shard_results: pa.Table) -> pa.Table:
            return pa.table(
                func(
                    {name: shard[name][0] for name in shard.column_names}, shard_results
                )
            )

        # Both sides of the cogroup share a lineage, so re-alias the columns to avoid ambiguous references.
        aliased = lookup_results.select(
            *(F.col(name).alias(name) for name in lookup_results.columns)
        )
        return (
            self._saved.drop("terms")
            .groupBy("shard")
            .cogroup(aliased.groupBy("shard"))
            .applyInArrow(apply_to_shard, output_schema)
        )


def count_terms(
    docs: DataFrame, count_fn: Callable[[pa.Array], Sequence], term_type: str
) -> DataFrame:
    """Return checkpointed `(term, uses)` totals. `count_fn` computes those two columns for an array of texts."""
    schema = f"term {term_type}, uses bigint"
    pa_schema = arrow_schema(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SHARD_BYTES):
            yield pa.record_batch(list(count_fn(batch["text"])), schema=pa_schema)

    partial_counts = docs.select(_valid_utf8_text()).mapInArrow(count_partition, schema)
    return checkpoint_and_clean_shuffle(
        partial_counts.groupBy("term").agg(F.sum("uses").alias("uses"))
    )


def collect_frequent_terms(terms: DataFrame, capacity: int) -> pa.Table:
    """Collect up to `capacity` frequent `(term, uses, ...)` rows to broadcast, using a histogram to find the cutoff."""
    histogram = (
        terms.groupBy(F.floor(8 * F.log("uses")))
        .agg(F.min("uses"), F.count("*"), F.sum("uses"))
        .collect()
    )
    total_uses = sum(bucket[-1] for bucket in histogram)
    min_uses = math.inf
    for _, uses, num_terms, _ in sorted(histogram, reverse=True):
        capacity -= num_terms
        if capacity >= 0 and uses >= MIN_BROADCAST_SHARE * total_uses:
            min_uses = uses
    is_frequent = (F.col("uses") >= min_uses) & (
        F.octet_length("term") <= MAX_BROADCAST_TERM_BYTES
    )
    return terms.where(is_frequent).toArrow().combine_chunks()


def align_to_shard_terms(
    lookup_results: pa.Table, column: str, num_terms: int
) -> np.ndarray:
    """Return `column` in the order of a shard's `num_terms` terms, with zero for unmatched terms."""
    matched_values = lookup_results[column].to_numpy()
    values = np.zeros(num_terms, matched_values.dtype)
    values[lookup_results["place"].to_numpy()] = matched_values
    return values


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _to_single_row_batch(values: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    def to_column(value, data_type: pa.DataType) -> pa.Array:
        if pa.types.is_list(data_type):
            return pa.ListArray.from_arrays(
                [0, len(value)], pa.array(value).cast(data_type.value_type), data_type
            )
        return pa.array([value], data_type)

    return pa.record_batch(list(map(to_column, values, schema.types)), schema=schema)
