"""Corpus-wide vocabulary statistics, used to choose which terms to index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypath.functions.tokens import normalize_token, tokens
from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import top_k_per_group, with_running_totals
from tallypath.operators.text.index import Keywords, term_frequencies, tokenize
from tallypath.runtime.lineage import cut, checkpoint_with_metrics, materialize

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14
# At this size, the frequent-items sketch has a maximum error of 3.5 / 65,536 of the total count.
MAX_TRACKED_PHRASES = 49_000
MIN_SUPPORT_DENOMINATOR = 5_000
SKETCH_MERGE_PARTITIONS = 256
# A bigram is used as a context feature only if its lift (observed / expected frequency) exceeds this value.
# This filters out stop words, which co-occur with everything.
MIN_LIFT = 5
# The synonym threshold is the midpoint of the sparsest similarity band that is GAP_PCT percentage points wide
# and starts within GAP_STARTS.
GAP_PCT, GAP_STARTS = 10, range(30, 81)


def rank_vocabulary(lines: DataFrame) -> DataFrame:
    """Rank tokens by frequency and compute their cumulative share of all occurrences.

    Returns `(token, hits, docs, rank, coverage)`.
    """
    token_stats = (
        term_frequencies(lines)
        .groupBy("token")
        .agg(F.sum("n").alias("hits"), F.count("*").alias("docs"))
    )
    token_stats, metrics = checkpoint_with_metrics(
        token_stats, hits="coalesce(sum(hits), 1)"
    )
    ranked = with_running_totals(
        token_stats,
        [],
        [F.desc("hits"), "token"],
        rank=F.lit(1),
        coverage=F.col("hits"),
    )
    return ranked.withColumn("coverage", F.col("coverage") / metrics["hits"])


def find_distinctive_terms(lines: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each document's `top_k` tokens by TF-IDF as `(doc, rank, token, score)`."""
    term_counts = materialize(term_frequencies(lines))
    n_docs = term_counts.agg(F.count_distinct("doc")).scalar()
    idf = (
        term_counts.groupBy("token")
        .count()
        .select("token", F.log(n_docs / F.col("count")).alias("rarity"))
    )
    scores = (
        Lookup(idf, "token")
        .join(term_counts)
        .selectExpr("doc", "token", "n * rarity AS score")
    )
    top_terms = top_k_per_group(
        scores, ["doc"], [F.round("score", 6).desc(), "token"], top_k
    )
    return top_terms.select("doc", "rank", "token", "score")


def estimate_vocabulary_size(lines: DataFrame) -> DataFrame:
    """Return `(area, tokens, vocabulary, postings)` per top-level folder, plus a total row with area `/`.

    The distinct counts are HyperLogLog estimates; the total row merges the per-folder sketches.
    """
    folder_sketches = (
        tokenize(
            lines.select(
                F.substring_index("folder", "/", 1).alias("top"), "doc", "text"
            )
        )
        .groupBy("top")
        .agg(
            F.count("*").alias("tokens"),
            F.hll_sketch_agg(F.xxhash64("token"), SKETCH_BITS).alias("vocabulary"),
            F.hll_sketch_agg(F.xxhash64("token", "doc"), SKETCH_BITS).alias("postings"),
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("vocabulary", "postings")
    ]
    return (
        folder_sketches.withColumn("area", F.explode(F.array("top", F.lit("/"))))
        .groupBy("area")
        .agg(F.sum("tokens").alias("tokens"), *estimates)
    )


def find_frequent_phrases(lines: DataFrame) -> DataFrame:
    """Return `(phrase, hits, total)` for bigrams with a support of at least 1 in 5,000.

    Each task builds a fixed-size sketch and the sketches are merged in two stages, so the raw bigrams are
    never shuffled. `hits` never undercounts, and overcounts by less than `total` / 10,000.
    """
    sketches = (
        _extract_bigrams(lines)
        .select(
            F.concat_ws(" ", "first", "second").alias("phrase"),
            F.spark_partition_id().alias("task"),
        )
        .groupBy(F.col("task") % SKETCH_MERGE_PARTITIONS)
        .agg(
            F.expr(f"approx_top_k_accumulate(phrase, {MAX_TRACKED_PHRASES}) AS sketch"),
            F.count("*").alias("total"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant avoids that case on empty partitions.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_PHRASES}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * MIN_SUPPORT_DENOMINATOR})) AS (phrase, hits)",
            "total",
        )
        .filter(F.col("hits") * MIN_SUPPORT_DENOMINATOR >= F.col("total"))
    )


def suggest_keywords(
    lines: DataFrame, keywords: Keywords, top_k: int = 10, min_shared: int = 2
) -> DataFrame:
    """Suggest up to `top_k` non-keyword tokens that occur in similar contexts to each keyword.

    A token's context vector holds the words directly before and after it, weighted by shifted
    pointwise mutual information (PMI); `similarity` is the cosine similarity of two vectors. Bigrams seen
    only once are ignored, and a suggestion must share at least `min_shared` contexts with the keyword.

    Returns `(keyword, rank, token, similarity, shared_contexts)`.
    """
    vectors = _build_context_vectors(_extract_bigrams(lines))
    keyword_lookup = Lookup(keywords.table.toDF("token"), "token")
    scores = _compute_similarities(
        keyword_lookup.join(vectors, "left_semi"),
        keyword_lookup.join(vectors, "left_anti"),
        min_shared,
    )
    suggestions = top_k_per_group(
        scores, ["keyword"], [F.desc("similarity"), "token"], top_k
    )
    return suggestions.select(
        "keyword", "rank", "token", "similarity", "shared_contexts"
    )


def find_keyword_synonyms(
    lines: DataFrame, keywords: Keywords, min_shared: int = 3
) -> DataFrame:
    """Find each keyword's synonyms using a learned similarity threshold rather than a fixed top-k.

    Tokens are compared as in `suggest_keywords`, after normalizing case and attached punctuation so that a
    keyword's own variants are not reported as synonyms. Lines are deduplicated first. Synonyms score far higher
    than tokens that share contexts by chance, so the threshold is set in the gap between the two groups,
    measured across all keywords.

    Returns `(keyword, rank, token, similarity, shared_contexts)`.
    """
    normalized_tokens = F.array_remove(
        F.transform(tokens("text"), lambda word: normalize_token(word)), ""
    )
    vectors = _build_context_vectors(
        _extract_bigrams(lines.select("text").distinct(), normalized_tokens)
    )
    keyword_lookup = Lookup(
        keywords.table.select(
            normalize_token("keyword").alias("token"), F.col("keyword").alias("given")
        ),
        "token",
    )
    scores = cut(
        _compute_similarities(
            keyword_lookup.join(vectors, "left_semi"), vectors, min_shared
        ).filter("keyword != token")
    )
    histogram = dict(
        scores.groupBy(F.floor(100 * F.col("similarity"))).count().collect()
    )
    gap_start = min(
        GAP_STARTS,
        key=lambda start: sum(
            histogram.get(start + offset, 0) for offset in range(GAP_PCT)
        ),
    )
    synonyms = keyword_lookup.renamed("keyword", "given").join(
        scores.filter(f"100 * similarity >= {gap_start + GAP_PCT / 2}")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY given ORDER BY similarity DESC, token) AS rank"
    )
    return synonyms.selectExpr(
        "given AS keyword", rank_expr, "token", "similarity", "shared_contexts"
    )


def _build_context_vectors(bigrams: DataFrame) -> DataFrame:
    """Return each token's L2-normalized, shifted-PMI context vector as `(token, context, weight)` rows."""
    bigram_counts, metrics = checkpoint_with_metrics(
        bigrams.groupBy("first", "second").agg(F.count("*").alias("n")),
        total="coalesce(sum(n), 1)",
    )
    repeated_bigrams = bigram_counts.filter("n > 1")
    for side in ("first", "second"):
        repeated_bigrams = Lookup(
            bigram_counts.groupBy(side).agg(F.sum("n").alias(f"n_{side}")), side
        ).join(repeated_bigrams)
    # Discount each count by one to offset PMI's bias towards rare bigrams.
    shifted_pmi = F.log(
        (F.col("n") - 1)
        / F.col("n_first")
        * metrics["total"]
        / F.col("n_second")
        / MIN_LIFT
    )
    vectors = cut(
        repeated_bigrams.withColumn("weight", shifted_pmi)
        .filter("weight > 0")
        .selectExpr(
            "stack(2, first, concat('>', second), second, concat('<', first)) AS (token, context)",
            "weight",
        )
    )
    norms = Lookup(
        vectors.groupBy("token").agg(F.expr("sqrt(sum(weight * weight)) AS norm")),
        "token",
    )
    return norms.join(vectors).selectExpr("token", "context", "weight / norm AS weight")


def _compute_similarities(
    keyword_vectors: DataFrame, token_vectors: DataFrame, min_shared: int
) -> DataFrame:
    """Compute cosine similarities between two sets of vectors from `_build_context_vectors`.

    Returns `(keyword, token, similarity, shared_contexts)` for pairs that share at least `min_shared` contexts.
    """
    return (
        Lookup(keyword_vectors.toDF("keyword", "context", "keyword_weight"), "context")
        .join(token_vectors)
        .groupBy("keyword", "token")
        .agg(
            F.expr("round(sum(weight * keyword_weight), 6) AS similarity"),
            F.count("*").alias("shared_contexts"),
        )
        .filter(F.col("shared_contexts") >= min_shared)
    )


def _extract_bigrams(lines: DataFrame, words: Column | None = None) -> DataFrame:
    """Return `(first, second)` for each adjacent pair in `words`, which defaults to the line's tokens."""
    return (
        lines.select((tokens("text") if words is None else words).alias("words"))
        .select("words", F.posexplode_outer("words").alias("position", "second"))
        .filter("position > 0")
        .selectExpr("words[position - 1] AS first", "second")
    )
