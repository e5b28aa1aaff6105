"""Baseline unigram language model with add-one (Laplace) smoothing."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.llm.batches import TokenizedTexts, split_words
from tallypath.llm.shards import (
    SHARD_BYTES,
    Csr,
    Shard,
    ShardedCorpus,
    align_to_shard_terms,
    count_terms,
    collect_frequent_terms,
)

# Words are never empty, so the empty string is a safe end-of-text token.
END_TOKEN = ""
# Maximum number of frequent tokens to broadcast for map-side scoring. The rest are looked up once per shard.
MAX_BROADCAST_TOKENS = 500_000

SHARD_SCORE_SCHEMA = "n_tokens array<bigint>, n_known array<bigint>, logs array<double>, rare binary, terms array<string>"


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model backed by a `(term, uses)` table of training token counts, including one end token per text."""

    counts: DataFrame
    fold_case: bool

    @classmethod
    def fit(cls, docs: DataFrame, fold_case: bool = True) -> "UnigramModel":
        """Count the tokens in the `text` column, lowercasing ASCII letters if `fold_case` is set.

        Null text is treated as empty, and duplicate rows are counted each time.
        """

        def count_tokens(texts: pa.Array) -> tuple:
            tokens = _tokenize_with_end_token(texts, fold_case)
            return tokens.vocabulary, np.bincount(tokens.ids)

        return cls(count_terms(docs, count_tokens, "string"), fold_case)

    def score(
        self, docs: DataFrame, *passthrough_cols: str, shard_bytes: int = SHARD_BYTES
    ) -> DataFrame:
        """Return `(doc_id, *passthrough_cols, n_tokens, n_known, score, train_tokens)` for every row.

        `score` is the log10 probability of the whole text, without truncation. All out-of-vocabulary tokens share
        one extra vocabulary entry. A null text contains only the end token, identical texts get identical scores,
        and empty input returns no rows. Other columns are ignored.
        """
        total_tokens, vocab_size = self.counts.selectExpr(
            "coalesce(sum(uses), 0)", "count(*)"
        ).first()
        fold_case = self.fold_case
        denominator = total_tokens + vocab_size + 1
        frequent_terms = docs.sparkSession.sparkContext.broadcast(
            collect_frequent_terms(self.counts, MAX_BROADCAST_TOKENS)
        )

        def score_frequent_tokens(texts: pa.Array) -> tuple:
            vocabulary, ids, offsets = _tokenize_with_end_token(texts, fold_case)
            counts = (
                frequent_terms.value["uses"]
                .take(pc.index_in(vocabulary, frequent_terms.value["term"]))
                .fill_null(0)
                .to_numpy()
            )
            matrix = Csr.of(ids, offsets)
            is_rare = counts == 0
            return (
                np.diff(offsets),
                *_evidence(matrix, counts),
                matrix.only(is_rare).packed(),
                vocabulary.filter(is_rare),
            )

        def finalize_scores(shard: Shard, term_counts: pa.Table) -> tuple:
            matrix = Csr.unpacked(shard["rare"])
            n_rare_known, rare_log_sums = _evidence(
                matrix,
                align_to_shard_terms(
                    term_counts, "uses", matrix.indices.max(initial=0) + 1
                ),
            )
            n_tokens, n_known, log_sums = (
                shard[name].values.to_numpy()
                for name in ("n_tokens", "n_known", "logs")
            )
            return (
                n_tokens,
                n_known + n_rare_known,
                log_sums + rare_log_sums - n_tokens * math.log10(denominator),
            )

        shards = ShardedCorpus(
            docs,
            passthrough_cols,
            score_frequent_tokens,
            SHARD_SCORE_SCHEMA,
            shard_bytes,
        )
        term_counts = shards.terms.join(self.counts, "term").drop("term")
        scored = shards.per_text(
            term_counts,
            finalize_scores,
            "n_tokens bigint, n_known bigint, score double",
        )
        return scored.withColumn("train_tokens", F.lit(total_tokens).cast("bigint"))


def _evidence(matrix: Csr, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of tokens with a nonzero count and the sum of `log10(count + 1)`."""
    return matrix.dot(np.sign(counts)), matrix.dot(np.log10(counts + 1))


def _tokenize_with_end_token(texts: pa.Array, fold_case: bool) -> TokenizedTexts:
    vocabulary, ids, offsets = split_words(
        pc.ascii_lower(texts) if fold_case else texts
    )
    extended_vocabulary = pa.concat_arrays(
        [vocabulary, pa.array([END_TOKEN], vocabulary.type)]
    )
    return TokenizedTexts(
        extended_vocabulary,
        np.insert(ids, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )
