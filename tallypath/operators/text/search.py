"""Run a batch of searches `(search_id, terms, without_terms)` in a single pass over the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypath.functions.tokens import tokens
from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import top_k_per_group, with_preceding_aggregate
from tallypath.operators.text.index import Keywords, keyword_counts, tokenize
from tallypath.operators.text.positions import FILE_KEY, find_token_positions
from tallypath.runtime.lineage import cut

BM25_K1 = 1.2
BM25_B = 0.75
NO_NEXT_POSITION = 2**62


def boolean_search(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Return `(search_id, doc, hits)` for documents that contain every required term and no excluded term."""
    terms = _explode_search_terms(searches)
    counts = keyword_counts(lines, Keywords(terms.select("token"))).withColumnRenamed(
        "keyword", "token"
    )
    return (
        Lookup(terms, "token")
        .join(counts)
        .groupBy("search_id", "doc")
        .agg(
            F.sum("n").alias("hits"),
            F.expr("every(wanted) AND count(*) = max(n_wanted)").alias("matches"),
        )
        .filter("matches")
        .drop("matches")
    )


def ranked_search(lines: DataFrame, searches: DataFrame, top: int = 10) -> DataFrame:
    """Return `(search_id, rank, doc, score)` for the `top` documents by BM25 that contain no excluded term."""
    terms = _explode_search_terms(searches)
    keywords = Keywords(terms.select("token"))
    # Group all other tokens under null so that one scan yields both term frequencies and document lengths.
    token = F.expr(f"if({keywords.may_hold('token')}, token, NULL) AS token")
    counts = cut(tokenize(lines).groupBy("doc", token).agg(F.count("*").alias("n")))
    doc_lengths = Lookup(counts.groupBy("doc").agg(F.sum("n").alias("length")), "doc")
    n_docs, n_tokens = doc_lengths.rows.agg(F.count("*"), F.sum("length")).first()
    avg_doc_length = n_tokens / n_docs if n_docs else 1.0

    hits = keywords.keep(counts.filter("token IS NOT NULL"))
    terms_with_doc_freq = terms.join(
        hits.groupBy("token").agg(F.count("*").alias("docs")), "token"
    )
    idf = F.log(1 + (n_docs - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / avg_doc_length)
    term_score = idf * (BM25_K1 + 1) * F.col("n") / (F.col("n") + length_norm)
    scores = (
        Lookup(terms_with_doc_freq, "token")
        .join(doc_lengths.join(hits))
        .groupBy("search_id", "doc")
        .agg(F.sum(term_score).alias("score"), F.every("wanted").alias("allowed"))
        .filter("allowed")
    )
    top_docs = top_k_per_group(
        scores, ["search_id"], [F.round("score", 6).desc(), "doc"], top
    )
    return top_docs.select("search_id", "rank", "doc", "score")


def phrase_search(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Return `(search_id, folder, doc, matches, first_line_id)` for files that contain `terms` as an exact phrase.

    Hits are grouped by their implied phrase start position, and a group with a hit for every term is a match.
    Matches may span lines and overlap. Hits whose adjacent tokens do not match the phrase are filtered out
    first, which keeps most hits of a common term out of the shuffle.
    """
    phrase_terms = (
        searches.select("search_id", tokens("terms").alias("words"))
        .selectExpr(
            "*", "size(words) AS n_words", "posexplode(words) AS (word_no, token)"
        )
        .selectExpr(
            "* EXCEPT (words)",
            "get(words, word_no - 1) AS previous",
            "get(words, word_no + 1) AS next",
        )
    )
    return (
        Lookup(phrase_terms, "token")
        .join(find_token_positions(lines, Keywords(phrase_terms.select("token"))))
        .filter("coalesce(before = previous, true) AND coalesce(after = next, true)")
        .groupBy(
            "search_id",
            *FILE_KEY,
            "n_words",
            (F.col("position") - F.col("word_no")).alias("start"),
        )
        .agg(F.count("*").alias("votes"), F.min("line_id").alias("line_id"))
        .filter("votes = n_words")
        .groupBy("search_id", *FILE_KEY)
        .agg(F.count("*").alias("matches"), F.min("line_id").alias("first_line_id"))
    )


def proximity_search(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Return `(search_id, folder, doc, span, start_position)` for each file's shortest passage with all required terms.

    Each hit is linked to the next position of the same term. A passage that starts at a hit ends at the
    running maximum of those positions over all earlier hits. Single-term searches return no rows.
    """
    terms = (
        _explode_search_terms(searches).filter("wanted AND n_wanted > 1").drop("wanted")
    )
    hits = cut(
        find_token_positions(lines, Keywords(terms.select("token"))).select(
            *FILE_KEY, "token", "position"
        )
    )
    linked_hits = Lookup(terms, "token").join(cut(_link_next_hits(hits)))
    passage = F.struct(
        (F.col("end") - F.col("position") + 1).alias("span"),
        F.col("position").alias("start_position"),
    )
    return (
        with_preceding_aggregate(
            linked_hits, ["search_id", *FILE_KEY], "position", "max", "next", "end"
        )
        .groupBy("search_id", *FILE_KEY)
        .agg(
            F.expr("count_if(position < 0) = max(n_wanted)").alias("has_all"),
            F.min(F.when(F.col("position") >= 0, passage)).alias("passage"),
        )
        .filter("has_all")
        .select("search_id", *FILE_KEY, "passage.*")
    )


def _link_next_hits(hits: DataFrame) -> DataFrame:
    """Return `(folder, doc, token, position, next)`, where `next` is the token's next position in the file.

    A sentinel row at position -1 points to the first hit of each token in each file.
    """
    token_key = [*FILE_KEY, "token"]
    reversed_hits = hits.withColumn("countdown", -F.col("position"))
    linked_hits = with_preceding_aggregate(
        reversed_hits, token_key, "countdown", "min", "position", "next"
    )
    sentinels = (
        hits.groupBy(*token_key)
        .agg(F.min("position").alias("next"))
        .withColumn("position", F.lit(-1))
    )
    return linked_hits.select(
        *token_key,
        "position",
        F.coalesce("next", F.lit(NO_NEXT_POSITION)).alias("next"),
    ).unionByName(sentinels)


def _explode_search_terms(searches: DataFrame) -> DataFrame:
    """Return `(search_id, n_wanted, token, wanted)`, with one row per distinct required or excluded term."""
    term_arrays = searches.select(
        "search_id",
        F.array_distinct(tokens("terms")).alias("terms"),
        F.array_distinct(tokens("without_terms")).alias("without_terms"),
    )
    return term_arrays.select(
        "search_id",
        F.size("terms").alias("n_wanted"),
        F.posexplode(F.concat("terms", "without_terms")).alias("word_no", "token"),
    ).selectExpr("search_id", "n_wanted", "token", "word_no < n_wanted AS wanted")
