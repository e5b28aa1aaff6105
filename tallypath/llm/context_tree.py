"""A byte-level language model based on context-tree weighting (CTW).

See Willems, Shtarkov and Tjalkens, "The context-tree weighting method: basic properties" (1995). Each byte is
decomposed into eight binary decisions, each with its own context tree over the preceding bytes. Every node mixes
its Krichevsky-Trofimov (KT) estimate and its children's probability with equal weight, so the root averages over
all prunings of the tree. Scoring does not update the trained trees.

An n-gram is a byte and its context packed into one integer: the predicted byte is the least significant and the
most recent context byte is the most significant. The model is the table of all observed n-grams. Branches (subtrees
rooted at two bytes of context) are weighted on the executors; only the two levels above them, which have at most
257 * 255 nodes, are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallypath.llm.batches import arrow_schema
from tallypath.llm.shards import SHARD_BYTES, Shard, ShardedCorpus, count_terms
from tallypath.runtime.lineage import checkpoint_and_clean_shuffle, release
from tallypath.runtime.sizing import get_shuffle_partitions

# This byte never occurs in UTF-8. It marks the end of each text and pads the context before its start.
BOUNDARY_BYTE = b"\xff"
BRANCH_DEPTH, MAX_DEPTH = 2, 6
GRAMS_PER_TASK = 500_000
# N-grams are extracted from this many bytes at a time, regardless of text length.
WINDOW_BYTES = 2**20
# Code lengths are fixed-point integers at this scale, so their sums do not depend on window boundaries.
UNITS_PER_BIT = 2**26

LEVEL_SCHEMA = "node bigint, zeros double, ones double, deeper double"
SMALL_COUNT_LIMIT = 64
LOG_GAMMA_OF_HALVES = np.array(
    [
        math.inf,
        *(math.lgamma(halves / 2) for halves in range(1, 2 * SMALL_COUNT_LIMIT + 1)),
    ]
)


class Level(NamedTuple):
    """The nodes at one depth, sorted ascending. A node id packs a context above a low byte identifying the decision.

    `deeper` is the log probability that a node's children assign to its training bits, or None at the leaf level.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    deeper: np.ndarray | None = None

    @classmethod
    def summed(cls, nodes: np.ndarray, *values: np.ndarray) -> "Level":
        unique_nodes, inverse = np.unique(nodes, return_inverse=True)
        return cls(unique_nodes, *(np.bincount(inverse, column) for column in values))

    def parents(self) -> "Level":
        kt_log_probs = self._estimate()
        weighted = (
            kt_log_probs
            if self.deeper is None
            else np.logaddexp(kt_log_probs, self.deeper) - math.log(2)
        )
        return Level.summed(_parent_nodes(self.nodes), self.zeros, self.ones, weighted)

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each bit at its node, mixing the KT estimate with `child_probs` from the level below."""
        if not len(self.nodes):
            return child_probs
        idx = np.searchsorted(self.nodes, nodes).clip(max=len(self.nodes) - 1)
        kt_probs = (np.where(bits, self.ones[idx], self.zeros[idx]) + 0.5) / (
            self.zeros[idx] + self.ones[idx] + 1
        )
        weight = (
            1
            if self.deeper is None
            else (1 + np.tanh((self._estimate() - self.deeper) / 2))[idx] / 2
        )
        return np.where(
            self.nodes[idx] == nodes,
            weight * kt_probs + (1 - weight) * child_probs,
            child_probs,
        )

    def _estimate(self) -> np.ndarray:
        """Return the KT log probability of each node's bits, which is independent of their order."""
        log_numerator = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        return (
            log_numerator - _log_gamma(self.zeros + self.ones + 1) - math.log(math.pi)
        )


@dataclass(frozen=True)
class ContextTree:
    """A trained CTW model: the n-gram counts `(term, uses)` and the tree levels at depths 1 and 0."""

    grams: DataFrame
    top: tuple[Level, Level]
    depth: int
    fold_case: bool

    @classmethod
    def fit(
        cls, docs: DataFrame, depth: int = 4, fold_case: bool = True
    ) -> "ContextTree":
        """Fit the model by counting each byte of `text` with its `depth` preceding bytes. `fold_case` lowercases A-Z.

        Duplicate rows are all counted. Null text is treated as empty and still contributes an end marker. Each
        branch is processed by a single task and has at most 256 ** (depth - 1) n-grams, regardless of corpus size.
        """
        if not BRANCH_DEPTH <= depth <= MAX_DEPTH:
            raise ValueError(
                f"The depth must be from {BRANCH_DEPTH} to {MAX_DEPTH} bytes."
            )
        ngrams = count_terms(
            docs,
            lambda texts: _count_ngrams(_pad_texts(texts, depth, fold_case), depth),
            "bigint",
        )
        level_schema = arrow_schema(LEVEL_SCHEMA)

        def aggregate_branches(branches: pa.Table) -> pa.Table:
            partial_levels = [
                _build_levels(branches, bit_index, depth)[-1].parents()
                for bit_index in range(8)
            ]
            return pa.table(
                list(map(np.concatenate, zip(*partial_levels))), schema=level_schema
            )

        partial_sums = _group_by_branch(ngrams, depth, ngrams.count()).applyInArrow(
            aggregate_branches, LEVEL_SCHEMA
        )
        node_totals = (
            partial_sums.groupBy("node")
            .sum("zeros", "ones", "deeper")
            .toArrow()
            .sort_by("node")
        )
        first_level = Level(*(column.to_numpy() for column in node_totals.columns))
        return cls(ngrams, (first_level, first_level.parents()), depth, fold_case)

    def score(
        self, docs: DataFrame, *passthrough_cols: str, shard_bytes: int = SHARD_BYTES
    ) -> DataFrame:
        """Return `(doc_id, *passthrough_cols, n_bytes, score, bits_per_byte)` per row. Other columns are ignored.

        `score` is the log10 probability of the full, untruncated text and its end marker. `bits_per_byte` is
        the code length divided by `n_bytes + 1`. Null text is treated as empty, identical texts get identical
        scores, and empty input returns no rows. A model trained on no data assigns eight bits per byte.
        """
        depth, fold_case = self.depth, self.fold_case

        def encode_texts(texts: pa.Array) -> tuple:
            padded = _pad_texts(texts, depth, fold_case)
            return padded, _count_ngrams(padded, depth)[0]

        def score_shard(shard: Shard, costs: pa.Table) -> tuple:
            padded = shard["texts"].values
            terms = costs["term"].combine_chunks()
            units = costs["units"].to_numpy()
            totals = np.zeros(len(padded), np.int64)
            for text_indices, ngrams in _iter_ngrams(padded, depth):
                np.add.at(
                    totals, text_indices, units[pc.index_in(ngrams, terms).to_numpy()]
                )
            n_symbols = pc.binary_length(padded).to_numpy() - depth
            total_bits = totals / UNITS_PER_BIT
            return n_symbols - 1, -total_bits * math.log10(2), total_bits / n_symbols

        shards = ShardedCorpus(
            docs,
            passthrough_cols,
            encode_texts,
            "texts array<binary>, terms array<bigint>",
            shard_bytes,
        )
        query_ngrams = checkpoint_and_clean_shuffle(
            shards.terms.select("term").distinct()
        )
        code_lengths = checkpoint_and_clean_shuffle(self._code_lengths(query_ngrams))
        costs = shards.terms.drop("place").join(code_lengths, "term")
        scored = shards.per_text(
            costs, score_shard, "n_bytes bigint, score double, bits_per_byte double"
        )
        release(query_ngrams, code_lengths)
        return scored

    def _code_lengths(self, query_ngrams: DataFrame) -> DataFrame:
        """Return `(term, units)`: the code length of each n-gram's last byte given its context."""
        depth = self.depth
        top_levels = self.top
        n_ngrams = self.grams.count() + query_ngrams.count()

        def compute_code_lengths(branches: pa.Table, queries: pa.Table) -> pa.Table:
            ngrams = queries["term"].to_numpy()
            code_lengths = np.zeros(len(queries))
            for bit_index in range(8):
                (nodes, bits), probs = _get_leaves_and_bits(ngrams, bit_index), np.full(
                    len(ngrams), 0.5
                )
                for level in (*_build_levels(branches, bit_index, depth), *top_levels):
                    probs = level.mix(nodes, bits, probs)
                    nodes = _parent_nodes(nodes)
                code_lengths -= np.log2(probs)
            return pa.table(
                {
                    "term": ngrams,
                    "units": np.rint(code_lengths * UNITS_PER_BIT).astype(np.int64),
                }
            )

        cogrouped = _group_by_branch(self.grams, depth, n_ngrams).cogroup(
            _group_by_branch(query_ngrams, depth, n_ngrams)
        )
        return cogrouped.applyInArrow(compute_code_lengths, "term bigint, units bigint")


def _group_by_branch(ngrams: DataFrame, depth: int, size: int) -> GroupedData:
    """Hash-partition n-grams by branch into enough groups to hold `size` n-grams."""
    n_groups = max(
        ngrams.sparkSession.sparkContext.defaultParallelism,
        math.ceil(size / GRAMS_PER_TASK),
    )
    branch = F.shiftright("term", 8 * (depth + 1 - BRANCH_DEPTH))
    bucketed = ngrams.withColumn("group", F.pmod(F.xxhash64(branch), F.lit(n_groups)))
    return bucketed.repartition(
        get_shuffle_partitions(ngrams.sparkSession), "group"
    ).groupBy("group")


def _build_levels(branches: pa.Table, bit_index: int, depth: int) -> list[Level]:
    """Build the tree levels for one bit position, from the leaves up to the branch roots."""
    (nodes, bits), counts = (
        _get_leaves_and_bits(branches["term"].to_numpy(), bit_index),
        branches["uses"].to_numpy(),
    )
    levels = [Level.summed(nodes, counts * (1 - bits), counts * bits)]
    for _ in range(depth - BRANCH_DEPTH):
        levels.append(levels[-1].parents())
    return levels


def _get_leaves_and_bits(
    ngrams: np.ndarray, bit_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's leaf and bit at `bit_index` (0-7). A decision is encoded as a 1 followed by the earlier bits."""
    return (
        ngrams >> 8 << 8 | (256 | ngrams & 255) >> (8 - bit_index),
        ngrams >> (7 - bit_index) & 1,
    )


def _parent_nodes(nodes: np.ndarray) -> np.ndarray:
    return nodes >> 16 << 8 | nodes & 255


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma for multiples of 0.5, using a lookup table for small values and Stirling's series otherwise."""
    series = (x - 0.5) * np.log(x) - x + math.log(2 * math.pi) / 2
    series += 1 / (12 * x) - 1 / (360 * x**3)
    precomputed = LOG_GAMMA_OF_HALVES[
        (2 * np.minimum(x, SMALL_COUNT_LIMIT)).astype(np.intp)
    ]
    return np.where(x <= SMALL_COUNT_LIMIT, precomputed, series)


def _pad_texts(texts: pa.Array, depth: int, fold_case: bool) -> pa.Array:
    """Return each text as bytes, with `depth` boundary bytes prepended and one appended as the end marker."""
    content = (pc.ascii_lower(texts) if fold_case else texts).cast(pa.binary())
    return pc.binary_join_element_wise(
        BOUNDARY_BYTE * depth, content, BOUNDARY_BYTE, b""
    )


def _iter_ngrams(
    padded: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and n-gram for every byte and end marker, one window at a time."""
    offsets = np.frombuffer(
        padded.buffers()[1], np.int32, len(padded) + 1, 4 * padded.offset
    ).astype(np.int64)
    data = np.frombuffer(padded.buffers()[2], np.uint8)
    for start in range(offsets[0], offsets[-1] - depth, WINDOW_BYTES):
        size = min(WINDOW_BYTES, offsets[-1] - depth - start)
        window = np.pad(data[start : start + size + depth], (0, 8))
        contexts = np.ndarray(size, "<i8", window, strides=(1,)) & (256**depth - 1)
        text_indices = np.repeat(
            np.arange(len(padded)), np.diff(offsets.clip(start, start + size))
        )
        is_within_text = (
            np.arange(start + depth, start + depth + size) < offsets[1:][text_indices]
        )
        yield text_indices[is_within_text], (
            contexts << 8 | window[depth : depth + size]
        )[is_within_text]


def _count_ngrams(padded: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their counts."""
    window_counts = [
        np.unique(ngrams, return_counts=True)
        for _, ngrams in _iter_ngrams(padded, depth)
    ]
    ngrams, counts = map(np.concatenate, zip(*window_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)
