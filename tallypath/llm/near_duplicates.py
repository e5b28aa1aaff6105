"""Near-duplicate detection using bottom-k MinHash sketches of word shingles.

Each document is represented by its set of distinct word shingles, with ASCII letters lowercased. A document
shorter than the shingle width forms a single shingle. Its sketch is the k smallest values of one hash function
over that set. An inverted index on sketch values generates candidate pairs, the sketch of their union estimates
Jaccard similarity, and the exact shingles verify it. Groups are the connected components of the verified pairs.

Posting lists are never expanded into all pairs. Identical sets are deduplicated, and each list is first compared
against one representative member, which merges a cluster of near-duplicates in linear time. Lists that still
span several components are then resolved by comparing only members that are in different components and can
still meet the threshold. Lists with very many such members are replaced by shorter LSH band lists (see `Bands`).
"""

from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallypath.llm.bands import Bands
from tallypath.llm.batches import HASH_MULTIPLIER, map_texts, run_bounds, split_words
from tallypath.llm.columns import (
    document_key,
    text_or_empty,
    unnest_columns,
    nest_columns,
)
from tallypath.llm.components import connected_components
from tallypath.operators.ordering import top_k_per_group
from tallypath.runtime.lineage import (
    cut,
    checkpoint_with_metrics,
    checkpoint_and_clean_shuffle,
    materialize,
    materialize_with_cleanup,
    release,
)
from tallypath.runtime.sizing import choose_partition_count

# Reject a pair on its estimate only if the estimate is this many standard errors below the threshold.
MARGIN_STANDARD_ERRORS = 6
# Members probed per unresolved posting list in the first pass, and the multiplier for each later pass.
FIRST_TRIES, GROWTH = 16, 64
PARITY_WORDS = 16
# A posting list is oversized if it has more than this many members outside its largest component.
MIN_CROWD = 256
# Approximate cost of one extra posting list entry, measured in pair comparisons.
COMPARISONS_PER_ENTRY = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Match documents whose sets of `words`-word shingles have a Jaccard similarity of at least `percent`."""

    words: int = 5
    percent: int = 80
    sketch_size: int = 64

    def __post_init__(self):
        if self.words < 1 or self.sketch_size < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles and sketches need a positive size, and the percentage must be 1 to 100."
            )

    @property
    def least_estimate(self) -> int:
        """Minimum estimated similarity, in percent, for a pair to be verified.

        With the defaults this is 50, giving a false negative rate of 2 in 100 million for pairs at the threshold.
        """
        standard_error = (self.percent * (100 - self.percent) / self.sketch_size) ** 0.5
        return max(0, int(self.percent - MARGIN_STANDARD_ERRORS * standard_error))


class _CandidateLists(NamedTuple):
    """Posting list `members` that may match another component in their list, with comparison cost statistics."""

    members: DataFrame
    most_outsiders: int
    comparisons: float


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` per row, where `component_id` is the group's smallest id.

    A document with no words forms its own group. `kept` is true when the row's id equals `component_id`,
    including for all rows that share that id. A group with only null ids has a null `component_id`. Other columns
    are ignored. All shingles are used regardless of text length, and empty input returns no rows.
    """
    doc_id = F.col("key.id")
    component_id = F.col("first.id")
    return materialize_with_cleanup(
        lambda: _with_group_min_key(docs, similarity)
    ).select(
        doc_id.alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing one with the smallest id and preserving all columns."""
    duplicate_keys = materialize_with_cleanup(
        lambda: _with_group_min_key(docs, similarity)
        .where("key != first")
        .select("key")
        .distinct()
    )
    unique_docs = top_k_per_group(
        nest_columns(docs, key=document_key()),
        ["key"],
        [F.xxhash64(F.col("row").cast("string"))],
        1,
    )
    return unnest_columns(unique_docs.join(duplicate_keys, "key", "left_anti"))


def _with_group_min_key(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `(key, size, first)` for every row, where `first` is the minimum key in its group."""
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    sketches = materialize(
        _compute_sketches(texts, similarity.words, similarity.sketch_size)
    )
    unique_sets = top_k_per_group(
        sketches.where("size > 0"), ["digest"], ["key"], 1
    ).drop("rank")
    nodes = checkpoint_and_clean_shuffle(
        unique_sets.withColumn("node", F.monotonically_increasing_id())
    )
    labelled_nodes = _with_components(
        nodes.drop("sketch"), _find_duplicate_components(nodes, texts, similarity)
    )
    min_keys = checkpoint_and_clean_shuffle(
        labelled_nodes.groupBy("component").agg(F.min("key").alias("first"))
    )
    min_key_by_digest = labelled_nodes.join(min_keys, "component").select(
        "digest", "first"
    )
    return sketches.join(min_key_by_digest, "digest", "left").select(
        "key", "size", F.coalesce("first", "key").alias("first")
    )


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `(node, component)` for each distinct shingle set that has at least one near-duplicate."""
    postings = _build_inverted_index(
        nodes.withColumn("component", F.col("node")), similarity.least_estimate
    )
    indexed_nodes = nodes.drop("digest").join(
        postings.select("node").distinct(), "node"
    )
    candidates = checkpoint_and_clean_shuffle(
        indexed_nodes.join(texts.dropDuplicates(["key"]), "key").drop("key")
    )

    representatives = cut(
        postings.groupBy("value").agg(
            F.max(F.struct("commonness", "node", "size")).alias("centre")
        )
    )
    size_filter = f"100 * least(size, centre.size) >= {similarity.percent} * greatest(size, centre.size)"
    pairs = (
        postings.join(representatives, "value")
        .where(size_filter)
        .selectExpr("centre.node AS src", "node AS dst")
    )
    edges = _verify_pairs(pairs, candidates, similarity)
    labels = connected_components(edges)

    members = _with_components(postings, labels)
    is_unresolved = (F.min("component") != F.max("component")) & (F.count("*") > 2)
    unresolved_values = cut(
        members.groupBy("value").agg(is_unresolved.alias("is_open")).where("is_open")
    )
    if not unresolved_values.isEmpty():
        unresolved_candidates = candidates.join(
            postings.join(unresolved_values, "value").select("node").distinct(), "node"
        )
        labels = _merge_candidate_groups(
            checkpoint_and_clean_shuffle(unresolved_candidates), labels, similarity
        )
    release(postings, candidates, representatives, edges, unresolved_values)
    return labels


def _merge_candidate_groups(
    candidates: DataFrame, labels: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge all components connected by a near-duplicate pair of `candidates`.

    This stage uses full hash sets instead of bottom-k sketches, so the posting list bounds are exact. Each pass
    compares some members outside a list's largest component with the rest, then removes them from the list.
    Starting with few probes lets a large cluster merge before all its pairs are generated.
    """
    percent = similarity.percent
    num_probes = FIRST_TRIES
    full_sketches = checkpoint_and_clean_shuffle(
        _with_components(_compute_full_sketches(candidates, similarity.words), labels)
    )
    # Size filter: a set that shares at most `rest` values can only match sets up to this size.
    max_match_size = F.expr(
        f"(rest * {100 + percent} - size * {percent}) div {percent}"
    )
    stale_checkpoints = [_build_inverted_index(full_sketches, percent)]
    postings = stale_checkpoints[0].select(
        "value", "node", "size", max_match_size.alias("reach")
    )
    parities = full_sketches.select("node", "parity")
    while True:
        candidate_lists = _prune_candidate_lists(_with_components(postings, labels))
        release(*stale_checkpoints)
        if (
            num_probes == FIRST_TRIES * GROWTH
            and candidate_lists.most_outsiders > MIN_CROWD
        ):
            candidate_lists = _without_crowds(candidate_lists, full_sketches, percent)
        members = candidate_lists.members
        outside_largest = members.where("component != largest")
        # Checkpoint first so both sides of the join are shuffled and AQE can split a skewed posting list.
        probes = cut(
            top_k_per_group(
                outside_largest, ["value"], [F.expr("size - reach"), "node"], num_probes
            )
        )
        left, right = (side.join(parities, "node") for side in (probes, members))
        pairs = left.alias("a").join(
            right.alias("b"), _candidate_pair_condition(percent)
        )
        edges = _verify_pairs(
            pairs.selectExpr("a.node AS src", "b.node AS dst"), candidates, similarity
        )
        if not edges.isEmpty():
            labels = connected_components(edges.union(labels))
        release(edges)
        if num_probes >= candidate_lists.most_outsiders:
            release(members, probes, full_sketches, candidates)
            return labels
        stale_checkpoints = [members, probes]
        num_probes = num_probes * GROWTH
        postings = members.join(probes, ["value", "node"], "left_anti").select(
            *postings.columns
        )


def _without_crowds(
    candidate_lists: _CandidateLists, full_sketches: DataFrame, percent: int
) -> _CandidateLists:
    """Replace all oversized posting lists with one LSH band index over their members, if it reduces comparisons."""
    members = candidate_lists.members
    is_oversized = F.col("outsiders") > MIN_CROWD
    oversized_members, metrics = checkpoint_with_metrics(
        members.where(is_oversized)
        .groupBy("node", "component")
        .agg(F.sum("outsiders").alias("comparisons")),
        size="count(*)",
        comparisons="coalesce(sum(double(comparisons)), 0)",
    )
    bands = Bands.for_crowd(metrics["size"], percent)
    options = [candidate_lists]
    num_entries = bands.keys * metrics["size"]

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(hash_sets: pa.Array) -> pa.Array:
        return pa.array(
            bands.keys_of(hashes.values.to_numpy() for hashes in hash_sets),
            pa.list_(pa.int64()),
        )

    if metrics["comparisons"] > COMPARISONS_PER_ENTRY * num_entries:
        sketches = oversized_members.join(full_sketches.drop("component"), "node")
        sketches = sketches.repartition(
            choose_partition_count(oversized_members.sparkSession, num_entries), "node"
        )
        band_keys = cut(
            sketches.select(
                "node", "component", "size", compute_band_keys("sketch").alias("keys")
            )
        )
        band_postings = band_keys.selectExpr(
            "* EXCEPT (keys)",
            f"size * 100 div {percent} AS reach",
            "explode(keys) AS value",
        )
        options.append(
            _prune_candidate_lists(
                band_postings.union(
                    members.where(~is_oversized).select(*band_postings.columns)
                )
            )
        )
        release(band_keys)
    cheapest, *discarded = sorted(options, key=lambda option: option.comparisons)
    release(oversized_members, *(option.members for option in discarded))
    return cheapest


def _prune_candidate_lists(members: DataFrame) -> _CandidateLists:
    """Drop members with no possible match, and add each list's `largest` component and `outsiders` count."""
    component_stats = members.groupBy("value", "component").agg(
        F.count("*"), F.min("size"), F.max("reach")
    )
    list_stats, metrics = checkpoint_with_metrics(
        component_stats.toDF("value", "component", "members", "size", "reach")
        .groupBy("value")
        .agg(
            F.sum("members").alias("length"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.max(F.struct("members", "component"))["component"].alias("largest"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        .where("outsiders > 0 AND least_size <= most_reach"),
        most="coalesce(max(outsiders), 0)",
        comparisons="coalesce(sum(double(outsiders) * length), 0)",
    )
    size_filtered = members.join(list_stats, "value").where(
        "least_size <= reach AND size <= most_reach"
    )
    remaining_members = cut(
        size_filtered.select(*members.columns, "largest", "outsiders")
    )
    release(list_stats)
    return _CandidateLists(remaining_members, metrics["most"], metrics["comparisons"])


def _candidate_pair_condition(percent: int) -> Column:
    """Build the join condition that members `a` and `b` of different components must satisfy to be similar.

    The Hamming distance between two parity bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
        for word in range(PARITY_WORDS)
    )
    return F.expr(
        "a.value = b.value AND a.component != b.component AND a.size <= b.reach AND b.size <= a.reach"
        f" AND {100 + percent} * ({hamming_distance}) <= {100 - percent} * (a.size + b.size)"
    )


def _build_inverted_index(nodes: DataFrame, percent: int) -> DataFrame:
    """Index the sketches that share at least `percent` of their values with other components.

    Returns `(value, node, size, rest, commonness)`. Uses prefix filtering: with values ordered rarest first, two
    similar sketches both appear in the posting list of their rarest shared value. `rest` counts a sketch's values
    from the current one onward. Postings where it falls below `percent` of the sketch are dropped, which keeps
    sketches out of the long posting lists caused by boilerplate.
    """
    postings = nodes.select(
        "node",
        "component",
        "size",
        F.size("sketch").alias("retained"),
        F.explode("sketch"),
    )
    postings = postings.withColumnRenamed("col", "value")
    spans_groups = (F.min("component") != F.max("component")).alias("spans_groups")
    value_counts = postings.groupBy("value").agg(
        F.count("*").alias("uses"), spans_groups
    )
    shared_values = checkpoint_and_clean_shuffle(value_counts.where("spans_groups"))
    node_window = Window.partitionBy("node")
    inverted_index = checkpoint_and_clean_shuffle(
        postings.join(shared_values, "value")
        .withColumn(
            "rest",
            F.row_number()
            .over(node_window.orderBy(F.desc("uses"), "value"))
            .cast("bigint"),
        )
        .withColumn("commonness", F.sum("uses").over(node_window))
        .where(f"100 * rest >= {percent}L * retained")
        .select("value", "node", "size", "rest", "commonness")
    )
    release(shared_values)
    return inverted_index


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `(src, dst)` pairs that pass the sketch estimate and then the exact Jaccard similarity check."""

    def filter_by_jaccard(batches):
        get_shingles = lru_cache(maxsize=2)(
            lambda text: _extract_shingles(text, similarity.words)
        )
        for batch in batches:
            is_match = []
            for src, dst in zip(
                batch["src_text"].cast(pa.binary()), batch["dst_text"].cast(pa.binary())
            ):
                src = get_shingles(src.as_py())
                dst = get_shingles(dst.as_py())
                overlap = len(src & dst)
                is_match.append(
                    100 * overlap
                    >= similarity.percent * (len(src) + len(dst) - overlap)
                )
            yield batch.select(["src", "dst"]).filter(pa.array(is_match, pa.bool_()))

    pairs = (
        pairs.where("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )
    for side in ("dst", "src"):
        pairs = pairs.join(
            candidates.selectExpr(
                f"node AS {side}", f"sketch AS {side}_sketch", f"text AS {side}_text"
            ),
            side,
        )
    likely_pairs = pairs.where(
        _estimate(similarity.sketch_size) >= similarity.least_estimate
    )
    return checkpoint_and_clean_shuffle(
        likely_pairs.drop("src_sketch", "dst_sketch").mapInArrow(
            filter_by_jaccard, "src bigint, dst bigint"
        )
    )


def _estimate(sketch_size: int) -> Column:
    """Estimate Jaccard similarity as the percentage of the union's sketch that is present in both sets."""
    union_sketch = F.slice(
        F.sort_array(F.array_union("src_sketch", "dst_sketch")), 1, sketch_size
    )
    return (
        100
        * F.size(
            F.array_intersect(
                F.array_intersect("src_sketch", "dst_sketch"), union_sketch
            )
        )
        / F.size(union_sketch)
    )


def _with_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _compute_sketches(texts: DataFrame, words: int, sketch_size: int) -> DataFrame:
    """Return `(key, size, digest, sketch)`: the shingle count, a digest of all hashes, and the bottom-k hashes."""

    def sketch_batch(batch: pa.Array) -> list:
        hash_sets = list(_hash_shingles(batch, words))
        digests = [blake2b(hashes, digest_size=16).digest() for hashes in hash_sets]
        return [
            list(map(len, hash_sets)),
            digests,
            [hashes[:sketch_size] for hashes in hash_sets],
        ]

    return map_texts(
        texts,
        F.col("key"),
        F.col("text"),
        sketch_batch,
        "size bigint, digest binary, sketch array<bigint>",
    )


def _compute_full_sketches(texts: DataFrame, words: int) -> DataFrame:
    """Return `(node, size, sketch, parity)`, with all shingle hashes and a bitmap of hash buckets with odd counts."""
    num_bits = 64 * PARITY_WORDS

    def sketch_batch(batch: pa.Array) -> list:
        hash_sets = list(_hash_shingles(batch, words))
        parities = (
            np.bincount((hashes >> 32) % num_bits, minlength=num_bits) & 1
            for hashes in hash_sets
        )
        return [
            list(map(len, hash_sets)),
            hash_sets,
            [np.packbits(parity).view(np.int64) for parity in parities],
        ]

    schema = "size bigint, sketch array<bigint>, parity array<bigint>"
    return map_texts(texts, F.col("node"), F.col("text"), sketch_batch, schema)


def _hash_shingles(texts: pa.Array, width: int):
    """Yield each text's distinct shingle hashes in ascending order."""

    def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
        hashes = np.zeros(max(0, len(values) - window_size + 1), np.uint64)
        for offset in range(window_size):
            hashes = (
                hashes ^ hashes >> 32 ^ values[offset : offset + len(hashes)]
            ) * HASH_MULTIPLIER
        return hashes.view(np.int64)

    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = pd.util.hash_array(vocabulary, categorize=False)[words.ids]
    shingle_hashes = hash_windows(word_hashes, width)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            yield hash_windows(word_hashes[start:end], max(1, end - start))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            yield sorted_hashes[run_bounds(sorted_hashes)[:-1]]


def _extract_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))
