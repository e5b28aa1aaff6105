"""The sparse document-term matrix of a corpus, stored as a global dictionary and compressed sparse row shards.

Each shard first builds its own sorted vocabulary. The dictionary is range-partitioned into sections, each of which
assigns ids to the words it receives. Words and ids are shuffled as one packed row per shard and section.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallypath.llm.batches import split_words
from tallypath.llm.columns import unnest_columns
from tallypath.llm.shards import SHARD_BYTES, Csr, Shard, ShardedCorpus
from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import with_preceding_aggregate, with_global_rank
from tallypath.runtime.lineage import checkpoint_and_count, materialize, release
from tallypath.runtime.sizing import get_shuffle_partitions

# Target number of words per dictionary section across all shards, reduced if needed to keep all tasks busy.
WORDS_PER_SECTION = 2_000_000
# Section boundaries are chosen from a sample of each shard's words, taken at this stride and truncated to this length.
BORDER_STRIDE, BORDER_LENGTH = 512, 64
# `words` is space-delimited, and `numbers` holds each word's index within the section.
LOOKUP_REQUEST_SCHEMA = "shard bigint, section bigint, words string"
LOOKUP_RESPONSE_SCHEMA = (
    "shard bigint, section bigint, numbers binary, words string, size bigint"
)
MATRIX_SCHEMA = "indptr array<int>, indices binary, counts binary, sums array<bigint>"


@dataclass(frozen=True)
class TermMatrix:
    """A document-term matrix whose columns are `dictionary (term, term_id)`, numbered from 0 in code point order.

    `shards (rows, indptr, indices, counts, sums)` holds its rows. Document `rows[i]` has the ascending term ids
    `indices[indptr[i] : indptr[i + 1]]`, with term frequencies in `counts` that add up to `sums[i]`. `indices`
    and `counts` are the raw bytes of 64-bit and 32-bit integers, respectively.
    """

    dictionary: DataFrame
    shards: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        *passthrough_cols: str,
        shard_bytes: int = SHARD_BYTES,
        section_words: int = WORDS_PER_SECTION,
    ) -> "TermMatrix":
        """Build the matrix from the case-sensitive words of each full `text`, reading the texts once.

        Every row of `docs`, including duplicates, becomes a matrix row labelled by `doc_id` and `passthrough_cols`.
        A null or empty text gives a row of zeros, a very long text makes its shard larger, and an empty input
        gives no shards. Other columns are ignored.
        """
        corpus = ShardedCorpus(
            docs,
            passthrough_cols,
            _build_local_matrix,
            "matrix binary, terms array<string>",
            shard_bytes,
        )
        num_partitions = get_shuffle_partitions(docs.sparkSession)
        boundaries = _compute_section_boundaries(
            corpus.terms.where("place > 0"), section_words, num_partitions
        )
        vocabularies = corpus.terms.where("place = 0 AND term != ''").select(
            "shard", "term"
        )
        requests = vocabularies.mapInArrow(
            partial(_build_lookup_requests, boundaries), LOOKUP_REQUEST_SCHEMA
        ).repartition(num_partitions, "section")
        responses = materialize(
            requests.groupBy("section").applyInArrow(
                _build_lookup_responses, LOOKUP_RESPONSE_SCHEMA
            )
        )

        sizes = responses.where("shard IS NULL").select("section", "size")
        section_offsets = with_preceding_aggregate(
            sizes, [], "section", "sum", "size", "first_id", block_bits=[16]
        )
        responses = Lookup(section_offsets.drop("size").fillna(0), "section").join(
            responses
        )
        words = responses.where("shard IS NULL").selectExpr(
            "first_id", "posexplode(split(words, ' ')) AS (number, term)"
        )
        lookup_results = responses.where("shard IS NOT NULL").select(
            "shard", "first_id", "numbers"
        )
        shards = corpus.per_shard(lookup_results, _build_global_matrix, MATRIX_SCHEMA)
        return cls(words.selectExpr("term", "first_id + number AS term_id"), shards)

    def row_totals(self) -> DataFrame:
        """Return each document with its row sum, `n_words`, and its number of nonzero entries, `n_distinct`."""
        totals_expr = "struct(row, sums[i] AS n_words, bigint(indptr[i + 1] - indptr[i]) AS n_distinct)"
        rows = self.shards.selectExpr(
            f"inline(transform(rows, (row, i) -> {totals_expr}))"
        )
        return unnest_columns(
            rows, n_words=F.col("n_words"), n_distinct=F.col("n_distinct")
        )

    def cells(self) -> DataFrame:
        """Return one row per document and `term_id` that it contains, with the term's `count`."""
        row_field = StructField("row", self.shards.schema["rows"].dataType.elementType)
        output_schema = StructType(
            [row_field, *StructType.fromDDL("term_id bigint, count int")]
        )
        pa_schema = to_arrow_schema(output_schema)

        def explode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch.to_struct_array()
            ):
                rows = shard["rows"].values
                sizes = np.diff(shard["indptr"].values.to_numpy())
                indices = np.frombuffer(shard["indices"].as_buffer(), np.int64)
                counts = np.frombuffer(shard["counts"].as_buffer(), np.int32)
                yield pa.record_batch(
                    [rows.take(np.arange(len(rows)).repeat(sizes)), indices, counts],
                    schema=pa_schema,
                )

        return unnest_columns(
            self.shards.mapInArrow(explode_shards, output_schema),
            term_id=F.col("term_id"),
            count=F.col("count"),
        )


def _build_local_matrix(texts: pa.Array) -> tuple:
    """Return the shard's packed matrix and its terms: the sorted vocabulary as one string, then a sample of words."""
    vocabulary, ids, bounds = split_words(texts)
    words, ranks = _sort_words(vocabulary)
    terms = pa.concat_arrays(
        [_join_words(words, [0, len(words)]), words[::BORDER_STRIDE]]
    )
    return Csr.of(ranks[ids], bounds).packed(), terms


def _compute_section_boundaries(
    samples: DataFrame, section_words: int, num_partitions: int
) -> np.ndarray:
    """Return a short lower bound for each section but the first. The boundaries affect only load balancing."""
    samples, num_samples = checkpoint_and_count(
        samples.selectExpr(f"left(term, {BORDER_LENGTH}) AS term")
    )
    step = max(
        1, min(section_words // BORDER_STRIDE, math.ceil(num_samples / num_partitions))
    )
    boundary_rows = (
        with_global_rank(samples, ["term"])
        .where(f"rank > 0 AND rank % {step} = 0")
        .collect()
    )
    release(samples)
    return np.array(sorted(row.term.encode() for row in boundary_rows), object)


def _build_lookup_requests(
    boundaries: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, vocabulary in zip(batch["shard"], batch["term"]):
            words = pc.split_pattern(vocabulary, " ").values
            starts = np.append(
                0,
                np.searchsorted(
                    words.cast(pa.binary()).to_numpy(zero_copy_only=False), boundaries
                ),
            )
            sections = np.flatnonzero(np.diff(starts, append=len(words)))
            joined = _join_words(words, np.append(starts[sections], len(words)))
            yield pa.record_batch(
                {
                    "shard": pa.repeat(shard, len(sections)),
                    "section": sections,
                    "words": joined,
                }
            )


def _build_lookup_responses(requests: pa.Table) -> pa.Table:
    """Return one row per shard, plus a final row with a null shard listing the section's words in code point order."""
    requested_words = pc.split_pattern(requests["words"].combine_chunks(), " ")
    encoded = requested_words.flatten().dictionary_encode()
    words, ranks = _sort_words(encoded.dictionary)
    packed_ids = _pack_segments(
        ranks[encoded.indices.to_numpy()], requested_words.offsets.to_numpy()
    )
    dictionary_cols = {
        "words": _join_words(words, [0, len(words)]),
        "size": [len(words)],
    }
    responses = requests.drop("words").append_column("numbers", packed_ids)
    dictionary_row = pa.table({"section": requests["section"][:1], **dictionary_cols})
    return pa.concat_tables([responses, dictionary_row], promote_options="permissive")


def _build_global_matrix(shard: Shard, lookup_results: pa.Table) -> tuple:
    matrix = Csr.unpacked(shard["matrix"])
    lookup_results = lookup_results.sort_by("first_id")
    relative_ids = np.frombuffer(
        b"".join(lookup_results["numbers"].to_pylist()), np.int32
    )
    sizes = (
        pc.binary_length(lookup_results["numbers"]).to_numpy() // relative_ids.itemsize
    )
    term_ids = relative_ids + np.repeat(lookup_results["first_id"].to_numpy(), sizes)
    sums = matrix.dot(np.ones_like(term_ids))
    return (
        matrix.indptr,
        term_ids[matrix.indices].tobytes(),
        matrix.counts.tobytes(),
        sums,
    )


def _sort_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words sorted by code point, and each input word's index in that order."""
    order = pc.sort_indices(words).to_numpy()
    ranks = np.empty(len(words), np.int32)
    ranks[order] = np.arange(len(words))
    return words.take(order), ranks


def _join_words(words: pa.Array, bounds: np.ndarray | list[int]) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(bounds, words), " ")


def _pack_segments(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the raw bytes of each segment of `values` between consecutive `bounds`."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
