"""Reports on how well a keyword list covers the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallypath.functions.tokens import normalize_token, tokens
from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import top_k_per_group
from tallypath.operators.text.index import (
    Keywords,
    filter_keywords,
    keyword_counts,
    tokenize,
)


def explode_keyword_hits(texts: DataFrame, keywords: Keywords) -> DataFrame:
    """Explode `text` into one row per `keyword` hit, with `is_first` flagging one hit per keyword and text.

    Counting the flags gives the number of texts that contain a keyword without shuffling by text.
    """
    hits = (
        texts.withColumn("text", tokens("text"))
        .withColumn(
            "text",
            F.expr(f"sort_array(filter(text, word -> {keywords.may_hold('word')}))"),
        )
        .select("*", F.posexplode_outer("text").alias("position", "token"))
        .filter("token IS NOT NULL")
        .withColumn(
            "is_first", F.expr("token IS DISTINCT FROM get(text, position - 1)")
        )
        .drop("text")
    )
    return filter_keywords(hits, keywords).drop("position")


def keyword_statistics(lines: DataFrame, keywords: Keywords) -> DataFrame:
    """Return `(keyword, hits, n_lines, docs, max_n)` for every keyword, with zeros for those that never occur."""
    stats = (
        explode_keyword_hits(lines, keywords)
        .groupBy("keyword", "doc")
        .agg(F.count("*").alias("n"), F.count_if("is_first").alias("n_lines"))
        .groupBy("keyword")
        .agg(
            F.sum("n").alias("hits"),
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("docs"),
            F.max("n").alias("max_n"),
        )
    )
    return keywords.table.join(stats, "keyword", "left").fillna(0)


def top_documents(lines: DataFrame, keywords: Keywords, top: int = 10) -> DataFrame:
    """Return `(keyword, rank, doc, n)` for each keyword's `top` documents by hit count, breaking ties by name."""
    top_docs = top_k_per_group(
        keyword_counts(lines, keywords), ["keyword"], [F.desc("n"), "doc"], top
    )
    return top_docs.select("keyword", "rank", "doc", "n")


def build_normalized_index(lines: DataFrame, keywords: Keywords) -> DataFrame:
    """Return `(term, doc, n, exact_n)`: hit counts ignoring case and surrounding punctuation, and exact hit counts."""
    terms = Keywords(
        keywords.table.select(normalize_token("keyword").alias("term")).filter(
            "term != ''"
        )
    )
    variant_counts = (
        terms.keep(tokenize(lines).withColumn("term", normalize_token("token")), "term")
        .groupBy("term", "doc", "token")
        .agg(F.count("*").alias("n"))
    )
    return (
        Lookup(keywords.table.selectExpr("keyword AS token", "true AS exact"), "token")
        .join(variant_counts, "left")
        .groupBy("term", "doc")
        .agg(F.sum("n").alias("n"), F.expr("sum(if(exact, n, 0))").alias("exact_n"))
    )


def build_concordance(
    lines: DataFrame, keywords: Keywords, width: int = 3
) -> DataFrame:
    """Return every keyword hit with its `position` in the line and up to `width` tokens of context on each side."""
    tokens_with_context = (
        lines.select("folder", "doc", "line_id", tokens("text").alias("words"))
        .select("*", F.posexplode_outer("words").alias("position", "token"))
        .selectExpr(
            "* EXCEPT (words)",
            f"concat_ws(' ', slice(words, greatest(position - {width}, 0) + 1, least(position, {width}))) AS left_text",
            f"concat_ws(' ', slice(words, position + 2, {width})) AS right_text",
        )
    )
    return filter_keywords(tokens_with_context, keywords)


def find_fuzzy_matches(lines: DataFrame, keywords: Keywords) -> DataFrame:
    """Return `(keyword, token, hits, docs)` for tokens at Levenshtein distance 1 from a keyword.

    A single edit leaves either the first or the second half of a keyword intact, so candidates come from
    an equi-join on hashed halves. Only the matching tokens are then counted per document.
    """
    keyword_halves = keywords.table.filter("keyword != ''").select(
        "keyword",
        F.explode(F.array(*_hash_halves("keyword", F.length("keyword")))).alias("half"),
    )
    join_keys = [
        half
        for delta in (-1, 0, 1)
        for half in _hash_halves("token", F.length("token") + delta)
    ]
    token_halves = (
        tokenize(lines)
        .select("token")
        .distinct()
        .withColumn("half", F.explode(F.array(*join_keys)))
    )
    matches = Lookup(
        Lookup(keyword_halves, "half")
        .join(token_halves)
        .filter(F.levenshtein("keyword", "token") == 1)
        .select("keyword", "token")
        .distinct(),
        "token",
    )
    token_counts = (
        matches.join(tokenize(lines), "left_semi")
        .groupBy("token")
        .agg(F.count("*").alias("hits"), F.count_distinct("doc").alias("docs"))
    )
    return matches.join(token_counts).select("keyword", "token", "hits", "docs")


def _hash_halves(column: str, keyword_length: Column) -> list[Column]:
    """Hash the prefix and suffix of `column` that correspond to the halves of a keyword of the given length."""
    prefix_length = F.shiftright(keyword_length, 1)
    return [
        F.xxhash64(keyword_length, F.left(column, prefix_length)),
        F.xxhash64(-keyword_length, F.right(column, keyword_length - prefix_length)),
    ]
