"""Helpers for processing Arrow text batches within a task, in slices small enough for memory and CPU caches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 1024**2
# The 64-bit golden ratio constant: an odd multiplier for mixing hashes.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text `i` has `vocabulary[ids[bounds[i] : bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one element or row per word, for each text."""
        has_words = np.diff(self.bounds) > 0
        sums = np.zeros((len(has_words), *values.shape[1:]))
        sums[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=np.float64
        )
        return sums


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. `texts` must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    bounds = np.concatenate([[0], np.cumsum(is_word)])[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each has about `target_bytes` in its `text` column. Individual texts are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, end in pairwise(
            run_bounds((np.cumsum(lengths) - lengths) // target_bytes)
        ):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    key: Column,
    text: Column,
    compute_columns: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Return each row's `key` and the `schema` columns, computed by `compute_columns` from an array of texts."""
    source = df.select(key, F.coalesce(text, F.lit("")).alias("text"))
    result_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            result = pa.record_batch(
                list(compute_columns(batch["text"])), schema=result_schema
            )
            yield result.add_column(0, batch.field(0), batch[0])

    return source.mapInArrow(
        map_batches, StructType([source.schema[0], *StructType.fromDDL(schema)])
    )
