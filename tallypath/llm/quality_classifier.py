"""A quality classifier trained on labelled positives and unlabelled text (PU learning), without negative examples.

See Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator" (2017), and for the class
prior Garg et al., "Mixture proportion estimation and PU learning" (2021).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypath.llm.batches import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    map_texts,
    run_bounds,
    split_words,
)
from tallypath.llm.columns import text_or_empty
from tallypath.runtime.lineage import passing_folder

# Language-independent word patterns. The fraction of a text's words that match each pattern is a feature.
WORD_PATTERNS = {
    "without a letter": r"^\PL+$",
    "capitalised": r"^\p{Lu}",
    "shouted": r"^\p{Lu}{2}",
    "with a digit": r"\pN",
    "with a symbol": r"[\pS#*%&@/\\_]",
    "ending a sentence": r"[.?!]$",
    "ending a clause": r"[,;:]$",
    "ending in several marks": r"[\pP\pS]{2}$",
}
# Feature hashing: words, and byte n-grams of each of these sizes, are hashed into 256 buckets each.
GRAM_BYTES, BUCKETS = (2, 3), 256
CONTENT_SIZE = BUCKETS * (1 + len(GRAM_BYTES))
# Features are clipped at this many standard deviations from the centre of the positives.
MAX_DEVIATION = 4.0
# Scale the buckets to a total variance of four shape features, so that they do not dominate by sheer number.
CONTENT_SCALE = math.sqrt(4 / CONTENT_SIZE)
# A bucket contributes only to the extent that the positives differ in it by more than this many standard errors.
# Otherwise the many buckets would overfit a small set of positives, and all other texts would score low.
MIN_EVIDENCE = 3
STEPS = 20
LEARNING_RATE = 0.3
MOMENTUM = 0.5
WEIGHT_DECAY = 2e-3
SCORE_BINS = 1000
# Number of rows per matrix multiplication within a task.
BLOCK_ROWS = 1024


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, features, content)` for every row, computed from its full text; other columns are ignored.

    `features` holds the shape features. `content` holds one byte per bucket of hashed words and n-grams: the square
    root of its relative frequency, scaled to 0-255. All values are zero for a text that is null or has no words.
    An empty input returns no rows.
    """

    def featurize(texts: pa.Array) -> list:
        words = split_words(texts)
        return [
            list(_extract_shape_features(texts, words)),
            list(map(bytes, _extract_content_features(texts, words))),
        ]

    text = F.make_valid_utf8(text_or_empty())
    return map_texts(
        docs, F.col("doc_id"), text, featurize, "features array<double>, content binary"
    )


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over content buckets and each shape feature's deviation above and below the positives' median.

    `centre` and `spread` standardise the shape features and buckets. `emphasis` scales each bucket by its
    statistical significance.
    """

    centre: np.ndarray
    spread: np.ndarray
    emphasis: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        positive_df: DataFrame,
        unlabelled_df: DataFrame,
        prior: float | None = None,
        max_rows: int = 20_000,
        batch_rows: int = 10_000,
    ) -> "QualityModel":
        """Fit the model by minimising the non-negative PU risk over two outputs of `extract_text_features`.

        Training uses at most `max_rows` labelled positives, sampled by hash, and every unlabelled row: each step
        sums the gradient of one mini-batch of at least `batch_rows` in Spark, and the batches cover all rows.
        The class `prior`, the fraction of good texts among the unlabelled ones, is estimated from all rows of both
        inputs unless given. Rows are not deduplicated. If either input is empty, every text scores 0.5.
        """
        positives, n_unlabelled = (
            _sample_rows(positive_df, max_rows),
            unlabelled_df.count(),
        )
        if not len(positives) or not n_unlabelled:
            return cls(*[np.zeros(0)] * 4, 0.5 if prior is None else prior)
        positives = _to_feature_matrix(
            *(positives[name].combine_chunks() for name in ("features", "content"))
        )
        centre = np.append(
            np.median(positives[:, :-CONTENT_SIZE], axis=0),
            positives[:, -CONTENT_SIZE:].mean(axis=0),
        )
        mean, mean_sq = (
            _sum_over_blocks(
                unlabelled_df, lambda block: _sum_moments(block - centre)
            ).reshape(2, -1)
            / n_unlabelled
        )
        variance = np.where(mean_sq - mean**2 > 1e-12, mean_sq - mean**2, 1)
        z_squared = (len(positives) * mean**2 / variance)[-CONTENT_SIZE:]
        bucket_scale = CONTENT_SCALE * (
            1 - MIN_EVIDENCE**2 / z_squared.clip(MIN_EVIDENCE**2)
        )
        model = cls(
            centre,
            np.sqrt(variance, dtype=np.float32),
            bucket_scale.astype(np.float32),
            np.zeros(0),
            0.5,
        )
        positives = np.concatenate(
            list(
                map(
                    model._design,
                    np.array_split(positives, len(positives) // BLOCK_ROWS + 1),
                )
            )
        )

        n_batches = min(max(n_unlabelled // batch_rows, 1), STEPS)
        batched_df = unlabelled_df.withColumn(
            "batch", F.pmod(F.xxhash64("doc_id", "features"), F.lit(n_batches))
        )
        with passing_folder(unlabelled_df.sparkSession, "batches") as temp_dir:
            batched_df.write.partitionBy("batch").parquet(temp_dir)
            staged_df = unlabelled_df.sparkSession.read.schema(
                batched_df.schema
            ).parquet(temp_dir)
            batches = [
                staged_df.where(staged_df.batch == batch_id)
                for batch_id in range(n_batches)
            ]
            # With a prior of 0.5, the model ranks texts by their likelihood ratio of positive to unlabelled.
            model = replace(model, weights=np.zeros(positives.shape[1]))._descended(
                positives, batches
            )
            prior = (
                model._estimate_prior(positive_df, unlabelled_df)
                if prior is None
                else prior
            )
            return replace(model, prior=prior)._descended(positives, batches)

    def score(self) -> Column:
        """Return a 0-1 quality score from the `extract_text_features` columns. Identical texts get identical scores."""
        if not len(self.weights):
            return F.lit(0.5)

        @F.arrow_udf("double")
        def score(features: pa.Array, content: pa.Array) -> pa.Array:
            logits = [
                (self._design(block) * self.weights).sum(axis=1)
                for block in _iter_feature_blocks(features, content)
            ]
            return pa.array(_sigmoid(np.concatenate(logits)))

        return score("features", "content")

    def _design(self, block: np.ndarray) -> np.ndarray:
        z_scores = ((block - self.centre) / self.spread).clip(
            -MAX_DEVIATION, MAX_DEVIATION
        )
        shape_features = z_scores[:, :-CONTENT_SIZE]
        content = z_scores[:, -CONTENT_SIZE:]
        columns = [
            shape_features.clip(0),
            (-shape_features).clip(0),
            self.emphasis * content,
            np.ones((len(block), 1)),
        ]
        return np.hstack(columns, dtype=np.float32)

    def _descended(
        self, positives: np.ndarray, batches: list[DataFrame]
    ) -> "QualityModel":
        def compute_block_stats(weights: np.ndarray, block: np.ndarray) -> np.ndarray:
            return _acceptance_stats(self._design(block), weights)

        def compute_gradient(weights: np.ndarray, step: int) -> np.ndarray:
            batch_stats = _sum_over_blocks(
                batches[step % len(batches)], partial(compute_block_stats, weights)
            )
            return (
                _risk_gradient(
                    _acceptance_stats(positives, weights), batch_stats, self.prior
                )
                if len(batch_stats)
                else 0 * weights
            )

        return replace(self, weights=_optimize_adam(compute_gradient, self.weights))

    def _estimate_prior(
        self, positive_df: DataFrame, unlabelled_df: DataFrame
    ) -> float:
        """Return the ratio of unlabelled to positive tail fractions at the score minimising its upper confidence bound."""
        tail_fractions, margin = [], 0.0
        for df in (positive_df, unlabelled_df):
            counts = np.zeros(SCORE_BINS + 1)
            for bin_index, count in (
                df.groupBy(F.floor(self.score() * SCORE_BINS).alias("bin"))
                .count()
                .collect()
            ):
                counts[bin_index] = count
            tail_fractions.append(np.cumsum(counts[::-1]) / counts.sum())
            margin += 1 / math.sqrt(counts.sum())
        positive_tail, unlabelled_tail = (
            tail[tail_fractions[0] > 0] for tail in tail_fractions
        )
        best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
        return float(min(1, unlabelled_tail[best_bin] / positive_tail[best_bin]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _acceptance_stats(design_matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the row count, the sum of the scores and the gradient of that sum as one vector."""
    scores = _sigmoid(design_matrix @ weights.astype(design_matrix.dtype))
    return np.concatenate(
        [[len(design_matrix), scores.sum()], scores * (1 - scores) @ design_matrix],
        dtype=np.float64,
    )


def _risk_gradient(
    positive_stats: np.ndarray, unlabelled_stats: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the sigmoid loss on positives and negatives, given each input's `_acceptance_stats`.

    The loss on the negatives is estimated as the loss on the unlabelled texts minus the contribution of the positives
    among them. An estimate below zero indicates overfitting, in which case the step only pushes it back up.
    """
    positive_term = prior * positive_stats[1:] / positive_stats[0]
    negative_term = unlabelled_stats[1:] / unlabelled_stats[0] - positive_term
    return (
        -negative_term[1:]
        if negative_term[0] < 0
        else negative_term[1:] - positive_term[1:]
    )


def _optimize_adam(
    gradient_fn: Callable[[np.ndarray, int], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Run Adam with weight decay and a learning rate that decays linearly to zero."""
    mean = np.zeros_like(weights)
    mean_sq = np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        grad = gradient_fn(weights, step) + WEIGHT_DECAY * np.append(weights[:-1], 0)
        mean = MOMENTUM * mean + (1 - MOMENTUM) * grad
        mean_sq = 0.999 * mean_sq + 0.001 * grad**2
        direction = (
            mean / (1 - MOMENTUM**step) / (np.sqrt(mean_sq / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - LEARNING_RATE * (1 - (step - 1) / STEPS) * direction
    return weights


def _sum_over_blocks(
    df: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the vectors that `block_fn` returns for each block of `df` in Spark. An empty input gives an empty array."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            block_fn(block)
            for batch in batches
            for block in _iter_feature_blocks(*batch.columns)
        )
        if np.ndim(total):
            yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    partial_sums_df = df.select("features", "content").mapInArrow(
        sum_partition, "place bigint, value double"
    )
    return (
        partial_sums_df.groupBy("place")
        .sum("value")
        .toArrow()
        .sort_by("place")[1]
        .to_numpy()
    )


def _sum_moments(offsets: np.ndarray) -> np.ndarray:
    return np.hstack([offsets, np.square(offsets, dtype=np.float64)]).sum(axis=0)


def _iter_feature_blocks(features: pa.Array, content: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(features), BLOCK_ROWS):
        yield _to_feature_matrix(
            features[start : start + BLOCK_ROWS], content[start : start + BLOCK_ROWS]
        )


def _to_feature_matrix(features: pa.Array, content: pa.Array) -> np.ndarray:
    columns = features.flatten().to_numpy(), np.frombuffer(
        b"".join(content.to_pylist()), np.uint8
    )
    return np.hstack(
        [values.reshape(len(features), -1) for values in columns], dtype=np.float32
    )


def _sample_rows(df: DataFrame, max_rows: int) -> pa.Table:
    """Sample up to `max_rows` rows by hash. The hash includes the id, so duplicate texts are sampled proportionally."""
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id", "features"), 11) / 2**53
    return (
        df.where(sample_key < 2 * max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
        .toArrow()
    )


def _extract_content_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return one row of `CONTENT_SIZE` bytes per text. Hashing is case-insensitive for ASCII letters."""
    text_indices = np.arange(len(texts))
    lower_texts = (
        pc.ascii_lower(pc.ascii_trim_whitespace(texts)).cast(pa.binary()).to_pylist()
    )
    lower_vocab = (
        pc.ascii_lower(words.vocabulary)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )

    def build_histogram(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        flat_indices = text_ids * BUCKETS + (hashes >> 56).astype(np.uint8)
        counts = np.bincount(flat_indices, minlength=len(texts) * BUCKETS).reshape(
            -1, BUCKETS
        )
        return np.rint(
            255 * np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))
        ).astype(np.uint8)

    word_hashes = pd.util.hash_array(lower_vocab, categorize=False)[words.ids]
    histograms = [
        build_histogram(np.repeat(text_indices, np.diff(words.bounds)), word_hashes)
    ]
    text_ids = np.repeat(text_indices, list(map(len, lower_texts)))
    buffer = b"".join([*lower_texts, bytes(8)])
    byte_windows = np.ndarray(len(text_ids), "<u8", buffer, strides=(1,))
    for size in GRAM_BYTES:
        starts = np.flatnonzero(text_ids[size - 1 :] == text_ids[: 1 - size])
        histograms.append(
            build_histogram(
                text_ids[starts],
                (byte_windows[starts] & 256**size - 1) * HASH_MULTIPLIER,
            )
        )
    return np.hstack(histograms)


def _extract_shape_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    word_counts = np.diff(words.bounds)
    matches = [
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_PATTERNS.values()
    ]
    vocab_stats = [
        column.to_numpy(zero_copy_only=False)
        for column in (pc.utf8_length(words.vocabulary), *matches)
    ]
    char_counts, *pattern_counts = (
        words.sum_per_text(values[words.ids]) for values in vocab_stats
    )

    text_word_keys = np.repeat(np.arange(len(texts)), word_counts) << 32 | words.ids
    adjacent_repeats = words.sum_per_text(np.diff(text_word_keys, prepend=-1) == 0)
    text_word_keys.sort()
    bounds = run_bounds(text_word_keys)
    text_ids = text_word_keys[bounds[:-1]] >> 32
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, text_ids, np.diff(bounds) - 1)
    duplicate_words = word_counts - np.bincount(text_ids, minlength=len(texts))

    lines = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    line_counts = np.maximum([len(text_lines) for text_lines in lines], 1)
    duplicate_lines = np.array(
        [len(text_lines) - len(set(text_lines)) for text_lines in lines]
    )
    ratios = np.array(
        [*pattern_counts, adjacent_repeats, max_repeats, duplicate_words]
    ) / np.maximum(word_counts, 1)
    log_sizes = np.log1p(
        [
            word_counts,
            char_counts / np.maximum(word_counts, 1),
            word_counts / line_counts,
        ]
    )
    return np.column_stack([*log_sizes, *ratios, duplicate_lines / line_counts])
