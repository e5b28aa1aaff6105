"""Word-based language identification with backoff to progressively shorter character n-grams.

See Jauhiainen et al., "HeLI, a word-based backoff method for language identification" (2016). Words are lowercased
runs of letters. A known word is scored by its log frequency in each language. An out-of-vocabulary (OOV) word gets
the mean score of its known n-grams at the longest length that has a match. The language with the highest total
is predicted.

The model stores every observed word and n-gram. A term's `gains` are its log frequency in each language minus
that of an unseen term. They are stored as fixed-point integers, so sums do not depend on partitioning.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypath.llm.batches import arrow_schema, split_words, slice_text_batches
from tallypath.llm.columns import bind_once, text_or_empty
from tallypath.llm.shards import Csr, Shard, ShardedCorpus, collect_frequent_terms
from tallypath.operators.joins import Lookup
from tallypath.runtime.lineage import checkpoint_and_clean_shuffle, materialize, release

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Pseudo-count for a term unseen in a language, as a fraction of one occurrence in the largest language.
SMOOTHING_COUNT = 0.1
GAIN_UNITS_PER_NAT = 2**12
# Word counts are pre-aggregated over this many bytes of text before the shuffle.
COUNT_BATCH_BYTES = 8 * 1024**2
# Above this many languages, the shard size used for scoring shrinks proportionally.
LANGUAGES_PER_SHARD = 16

WORD_COUNT_SCHEMA = "lang string, term string, uses bigint"
SHARD_SCORE_SCHEMA = "n_words array<bigint>, has_letter array<boolean>, gains array<bigint>, rare binary, terms array<string>"
TEXT_SCORE_SCHEMA = "n_words bigint, has_letter boolean, gains array<bigint>"


@dataclass(frozen=True)
class LanguageModel:
    """Languages sorted by code point, a `(term, gains, uses)` word table, and a `(term, gains)` lookup per n-gram length."""

    languages: list[str]
    words: DataFrame
    grams: dict[int, Lookup]

    @classmethod
    def fit(cls, docs: DataFrame, max_ngram_size: int = 4) -> "LanguageModel":
        """Fit the model on the `(text, lang)` rows with a non-null `lang`. Duplicate rows are all counted.

        A language with no terms of a given length gets zero gain at that length.
        """
        word_counts = checkpoint_and_clean_shuffle(_count_words(docs))
        languages = sorted(
            row.lang
            for row in word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
        ngram_counts = materialize(_count_ngrams(word_counts, max_ngram_size))
        word_gains = materialize(_compute_gains(word_counts, languages))
        ngram_gains = {
            size: Lookup(
                _compute_gains(
                    ngram_counts.filter(F.col("size") == size), languages
                ).drop("uses"),
                "term",
            )
            for size in range(1, max_ngram_size + 1)
        }
        release(word_counts, ngram_counts)
        return cls(languages, word_gains, ngram_gains)

    def predict(self, docs: DataFrame, broadcast_entries: int = 2_000_000) -> DataFrame:
        """Return `(doc_id, lang_pred, score)` per row, based only on its text. Other columns are ignored.

        `score` ranges from 0 to 1, and ties resolve to the first language in code point order. Texts that are
        null or contain no letters get `und` with score 0, as do all texts if the model has no languages.

        Texts are never truncated, duplicate rows get identical results, and empty input returns no rows.

        Frequent words, up to `broadcast_entries` word-language pairs, are broadcast and scored map-side. Every
        other word is looked up once per shard, so this limit does not affect the result.
        """
        n_languages = len(self.languages)
        if not n_languages:
            return docs.select(
                "doc_id",
                F.lit(UNDETERMINED).alias("lang_pred"),
                F.lit(0.0).alias("score"),
            )
        frequent_words = collect_frequent_terms(
            self.words, broadcast_entries // n_languages
        ).drop("uses")
        broadcast_words = docs.sparkSession.sparkContext.broadcast(frequent_words)
        shard_bytes = COUNT_BATCH_BYTES // math.ceil(n_languages / LANGUAGES_PER_SHARD)
        shards = ShardedCorpus(
            docs,
            [],
            lambda texts: _score_frequent_words(
                texts, broadcast_words.value, n_languages
            ),
            SHARD_SCORE_SCHEMA,
            shard_bytes,
        )

        oov_words = checkpoint_and_clean_shuffle(
            shards.terms.select("term").join(self.words, "term", "left_anti").distinct()
        )
        backoff_gains = list(self._backed_off(oov_words))
        rare_gains = shards.terms.join(
            reduce(DataFrame.union, backoff_gains, self.words.drop("uses")), "term"
        ).drop("term")
        scored = shards.per_text(
            rare_gains,
            lambda shard, shard_gains: _add_rare_word_scores(
                shard, shard_gains, n_languages
            ),
            TEXT_SCORE_SCHEMA,
        )
        release(oov_words, *backoff_gains)
        return scored.select("doc_id", *self._verdict())

    def _backed_off(self, oov_words: DataFrame) -> Iterator[DataFrame]:
        """For each n-gram length, yield `(term, gains)` for the OOV words whose longest known n-grams have that length."""
        mean_expr = self._combined(lambda gain: F.floor(F.avg(gain)).cast("int"))
        # Use a surrogate key so that a very long word is not copied for each of its n-grams.
        remaining = with_ids = materialize(
            oov_words.withColumn("word", F.monotonically_increasing_id())
        )
        for size in sorted(self.grams, reverse=True):
            ngrams = remaining.withColumn(
                "term", F.explode(_extract_ngrams(size, size))
            )
            mean_gains = self.grams[size].join(ngrams).groupBy("word").agg(mean_expr)
            scored = checkpoint_and_clean_shuffle(
                remaining.join(mean_gains, "word").select("term", "gains")
            )
            yield scored
            remaining = remaining.join(scored, "term", "left_anti")
        release(with_ids)

    def _combined(self, aggregate: Callable[[Column], Column]) -> Column:
        """Aggregate the `gains` array element-wise, producing one value per language."""
        return F.array(
            *(aggregate(F.col("gains")[i]) for i in range(len(self.languages)))
        ).alias("gains")

    def _verdict(self) -> tuple[Column, Column]:
        gains = F.col("gains")
        has_letter = F.col("has_letter")
        best_lang = F.element_at(
            F.lit(self.languages),
            F.array_position(gains, F.array_max(gains)).cast("int"),
        )
        # Words are far from independent, so the evidence grows only with the square root of the word count.
        temperature = GAIN_UNITS_PER_NAT * F.sqrt(F.greatest("n_words", F.lit(1)))

        def compute_confidence(max_gain: Column) -> Column:
            return 1 / F.aggregate(
                gains,
                F.lit(0.0),
                lambda acc, gain: acc + F.exp((gain - max_gain) / temperature),
            )

        return (
            F.when(has_letter, best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
            F.when(has_letter, bind_once(F.array_max(gains), compute_confidence))
            .otherwise(0.0)
            .alias("score"),
        )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")


def _extract_ngrams(min_size: int, max_size: int) -> Column:
    """Extract the longest n-gram in the size range at each position of the space-padded `term`, in a single pass."""
    return F.regexp_extract_all(
        F.expr("concat(' ', term, ' ')"), F.lit(f"(?=(.{{{min_size},{max_size}}}))."), 1
    )


def _count_words(docs: DataFrame) -> DataFrame:
    result_schema = arrow_schema(WORD_COUNT_SCHEMA)

    def count_batches(batches):
        for batch in slice_text_batches(batches, COUNT_BATCH_BYTES):
            for lang in pc.unique(batch["lang"]):
                words = split_words(
                    _normalize_texts(
                        batch["text"].filter(pc.equal(batch["lang"], lang))
                    )
                )
                counts = np.bincount(words.ids)
                yield pa.record_batch(
                    [pa.repeat(lang, len(counts)), words.vocabulary, counts],
                    schema=result_schema,
                )

    labelled = docs.select(
        F.col("lang").cast("string"), F.make_valid_utf8(text_or_empty()).alias("text")
    ).dropna()
    return (
        labelled.mapInArrow(count_batches, WORD_COUNT_SCHEMA)
        .groupBy("lang", "term")
        .agg(F.sum("uses").alias("uses"))
    )


def _count_ngrams(word_counts: DataFrame, max_size: int) -> DataFrame:
    """Return `(lang, size, term, uses)`. Only the longest n-grams are extracted; shorter ones are their prefixes."""
    total_count = F.sum("uses").alias("uses")
    return (
        word_counts.select(
            "lang", "uses", F.explode(_extract_ngrams(1, max_size)).alias("gram")
        )
        .groupBy("lang", "gram")
        .agg(total_count)
        .selectExpr("*", "explode(sequence(1, length(gram))) AS size")
        .groupBy("lang", "size", F.expr("left(gram, size) AS term"))
        .agg(total_count)
    )


def _compute_gains(counts: DataFrame, languages: list[str]) -> DataFrame:
    """Compute `(term, gains, uses)` from the counts `(lang, term, uses)`."""
    lang_totals = dict(counts.groupBy("lang").sum("uses").collect())

    def compute_gain(lang: str) -> Column:
        if lang not in lang_totals:
            return F.lit(0)
        term_count = F.max(F.when(F.col("lang") == lang, F.col("uses")))
        nats = F.log(term_count) + math.log(
            max(lang_totals.values()) / (SMOOTHING_COUNT * lang_totals[lang])
        )
        return F.coalesce((GAIN_UNITS_PER_NAT * nats).cast("int"), F.lit(0))

    gains = F.array(*map(compute_gain, languages)).cast("array<int>")
    return counts.groupBy("term").agg(gains.alias("gains"), F.sum("uses").alias("uses"))


def _score_frequent_words(
    texts: pa.Array, frequent_words: pa.Table, n_languages: int
) -> list:
    """Return the `SHARD_SCORE_SCHEMA` columns: the gains from `frequent_words` and a sparse matrix of the other words."""
    vocabulary, ids, bounds = split_words(_normalize_texts(texts))
    matrix = Csr.of(ids, bounds)
    term_indices = (
        pc.index_in(vocabulary, frequent_words["term"]).fill_null(-1).to_numpy()
    )
    gains = _sum_gains(matrix, term_indices, frequent_words, n_languages).ravel()
    has_letter = pc.match_substring_regex(texts, r"\pL")
    is_rare = term_indices < 0
    return [
        np.diff(bounds),
        has_letter,
        gains,
        matrix.only(is_rare).packed(),
        vocabulary.filter(is_rare),
    ]


def _add_rare_word_scores(shard: Shard, rare_gains: pa.Table, n_languages: int) -> list:
    """Return the `TEXT_SCORE_SCHEMA` columns, given `(place, gains)` for the shard's rare words that have a score."""
    matrix = Csr.unpacked(shard["rare"])
    term_indices = np.full(matrix.indices.max(initial=0) + 1, -1)
    term_indices[rare_gains["place"].to_numpy()] = np.arange(len(rare_gains))
    gains = shard["gains"].values.to_numpy().reshape(-1, n_languages) + _sum_gains(
        matrix, term_indices, rare_gains, n_languages
    )
    return [shard["n_words"].values, shard["has_letter"].values, list(gains)]


def _sum_gains(
    matrix: Csr, term_indices: np.ndarray, terms: pa.Table, n_languages: int
) -> np.ndarray:
    """Sum gains per text and language. `term_indices` maps each `matrix` column to a row of `terms`, or -1 if absent."""
    gains_by_language = (
        pc.list_flatten(terms["gains"]).to_numpy().reshape(-1, n_languages).T
    )
    return np.column_stack(
        [
            matrix.dot(np.append(gains.astype(np.int64), 0)[term_indices])
            for gains in gains_by_language
        ]
    )
