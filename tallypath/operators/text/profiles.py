"""Keyword co-occurrence and nearest-neighbour search over per-document keyword count vectors (profiles)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import top_k_per_group, with_global_rank
from tallypath.operators.text.index import Keywords, keyword_counts
from tallypath.runtime.lineage import cut, checkpoint_and_count
from tallypath.runtime.sizing import choose_partition_count

SIGNATURE_LENGTH = 6
MAX_PRODUCT_KEYWORDS = 2_048


def build_keyword_profiles(lines: DataFrame, keywords: Keywords) -> DataFrame:
    """Return `(doc, keywords, counts)` with parallel arrays sorted by keyword and no longer than the keyword list."""
    return (
        keyword_counts(lines, keywords)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("keyword", "n"))).alias("entries"))
        .selectExpr("doc", "entries.keyword AS keywords", "entries.n AS counts")
    )


def compute_cooccurrence(lines: DataFrame, keywords: Keywords) -> DataFrame:
    """Return `(keyword_a, keyword_b, docs, lift)` for keywords that co-occur in a document.

    A lift of 1 means the keywords are independent. Each batch of documents is pre-aggregated into pair
    counts with one matrix product, which avoids exploding each document's pairs into rows.
    """
    pair_counts = cut(
        build_keyword_profiles(lines, keywords)
        .mapInArrow(
            _count_cooccurrences, "keyword_a string, keyword_b string, docs bigint"
        )
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("docs").alias("docs"))
    )
    doc_frequencies = Lookup(
        pair_counts.filter("keyword_a = keyword_b").select("keyword_a", "docs"),
        "keyword_a",
    )
    pairs = pair_counts.filter("keyword_a < keyword_b")
    for side in "ab":
        pairs = doc_frequencies.renamed(f"keyword_{side}", f"docs_{side}").join(pairs)
    n_docs = lines.agg(F.count_distinct("doc").cast("double")).scalar()
    lift = F.col("docs") * n_docs / (F.col("docs_a").cast("double") * F.col("docs_b"))
    return pairs.select("keyword_a", "keyword_b", "docs", lift.alias("lift"))


def find_similar_documents(
    profiles: DataFrame, top: int = 5, orderings: int = 6, block_size: int = 512
) -> DataFrame:
    """Return `(doc, neighbour, similarity)` for each document's `top` approximate nearest neighbours.

    Documents are sorted several times by a weighted MinHash signature of their profile, which places
    similar ones close together. Each ordering is split into blocks of `block_size`, and each block is
    searched exhaustively, so the reported cosine similarities are exact. The cost is linear in the number
    of documents, even when many share a profile. More `orderings` improve recall.
    """
    profiles, n_docs = checkpoint_and_count(profiles)

    def weighted_hash(keyword, count):
        uniform = (F.pmod(F.xxhash64("ordering", keyword), F.lit(2**40)) + 0.5) / 2**40
        return F.struct(
            (-F.log(uniform) / F.pow(count, 3)).alias("wait"),
            F.hash(keyword).alias("mark"),
        )

    signature = F.slice(
        F.sort_array(F.zip_with("keywords", "counts", weighted_hash))["mark"],
        1,
        SIGNATURE_LENGTH,
    )
    replicated = profiles.withColumn(
        "ordering", F.explode(F.sequence(F.lit(0), F.lit(orderings - 1)))
    )
    ranked = with_global_rank(
        replicated.withColumn("signature", signature), ["ordering", "signature", "doc"]
    )
    # Offset the block boundaries per ordering so that adjacent documents are not always in different blocks.
    block_id = F.expr(
        f"(rank % {max(n_docs, 1)}L + ordering * {block_size // orderings}) div {block_size}"
    )
    candidates = (
        ranked.select("ordering", block_id.alias("block"), *profiles.columns)
        .repartition(
            choose_partition_count(profiles.sparkSession, 10 * n_docs * orderings),
            "ordering",
            "block",
        )
        .groupBy("ordering", "block")
        .applyInArrow(
            lambda docs: _find_nearest_in_block(docs, top),
            "doc string, neighbour string, similarity double",
        )
    )
    deduplicated = (
        candidates.repartition("doc")
        .groupBy("doc", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_k_per_group(
        deduplicated, ["doc"], [F.desc("similarity"), "neighbour"], top
    ).drop("rank")


def _build_count_matrix(profiles: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    """Return a dense document-term count matrix and the sorted keywords that label its columns."""
    words = profiles["keywords"].flatten()
    vocabulary = words.unique().sort()
    matrix = np.zeros((profiles.num_rows, len(vocabulary)))
    row_indices = pc.list_parent_indices(profiles["keywords"]).to_numpy()
    matrix[row_indices, pc.index_in(words, vocabulary).to_numpy()] = (
        profiles["counts"].flatten().to_numpy()
    )
    return matrix, vocabulary


def _count_cooccurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if (
            batch.num_rows > 1
            and len(batch["keywords"].flatten().unique()) > MAX_PRODUCT_KEYWORDS
        ):
            midpoint = batch.num_rows // 2
            yield from _count_cooccurrences([batch[:midpoint], batch[midpoint:]])
            continue
        matrix, vocabulary = _build_count_matrix(batch)
        incidence = np.sign(matrix)
        pair_counts = np.triu(incidence.T @ incidence)
        a, b = np.nonzero(pair_counts)
        yield pa.record_batch(
            {
                "keyword_a": vocabulary.take(a),
                "keyword_b": vocabulary.take(b),
                "docs": pair_counts[a, b].astype(np.int64),
            }
        )


def _find_nearest_in_block(docs: pa.Table, top: int) -> pa.Table:
    (block,) = docs.sort_by("doc").combine_chunks().to_batches()
    matrix, _ = _build_count_matrix(block)
    dot_products = matrix @ matrix.T
    squared_norms = dot_products.diagonal()
    cosines = dot_products / np.sqrt(np.outer(squared_norms, squared_norms))
    np.fill_diagonal(cosines, 0)
    nearest = np.argpartition(-cosines, min(top, len(cosines)) - 1, axis=1)[:, :top]
    doc_idx, candidate_idx = np.nonzero(np.take_along_axis(cosines, nearest, axis=1))
    neighbour_idx = nearest[doc_idx, candidate_idx]
    doc_names = block["doc"]
    return pa.table(
        {
            "doc": doc_names.take(doc_idx),
            "neighbour": doc_names.take(neighbour_idx),
            "similarity": cosines[doc_idx, neighbour_idx],
        }
    )
