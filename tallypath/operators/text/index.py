"""Build term counts and posting lists from lines of text. Lines with the same `doc` form one document."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypath.functions.tokens import tokens
from tallypath.operators.bloom import BloomFilter
from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import (
    concat_in_order,
    collect_sorted_blocks,
    concat_sorted_runs,
)
from tallypath.runtime.lineage import cut
from tallypath.sources.tables import create_local_table

MAX_INLINE_KEYWORDS = 2_000
POSTINGS_PER_BLOCK = 128
POSTINGS_PER_LINE = 100_000


class Keywords:
    """A set of exact-match keywords, built from the distinct non-null values of a single-column DataFrame.

    A short list is inlined as an `IN` predicate in the scan. A longer one uses a broadcast join if it is small
    enough, and otherwise a join with a Bloom prefilter that drops nearly all other tokens before any shuffle.
    """

    def __init__(self, words: DataFrame):
        non_null_words = words.toDF("keyword").dropna()
        self.table = non_null_words.distinct()
        head = [row.keyword for row in non_null_words.take(MAX_INLINE_KEYWORDS + 1)]
        self.is_empty = not head
        self._inline = (
            ", ".join(map(_to_sql_literal, sorted(set(head))))
            if len(head) <= MAX_INLINE_KEYWORDS
            else None
        )

    @classmethod
    def of(cls, spark: SparkSession, words: Iterable[str]) -> "Keywords":
        if isinstance(words, str):
            raise TypeError("Give the keywords as a list, not as one string.")
        return cls(
            create_local_table(spark, [(word,) for word in words], "keyword string")
        )

    def may_hold(self, token: str) -> str:
        """Return a SQL predicate on `token` that matches every keyword. It is exact only for an inlined list."""
        return (
            "true" if self._inline is None else f"{token} IN ({self._inline or 'NULL'})"
        )

    def keep(self, df: DataFrame, column: str = "token") -> DataFrame:
        """Filter `df` to the rows whose `column` is a keyword."""
        if self._inline is not None:
            return df.filter(self.may_hold(column))
        lookup = self._lookup.renamed(column)
        if lookup.is_small:
            return lookup.join(df, "left_semi")
        candidates = df.filter(self._bloom.may_hold(F.col(column)))
        if df.isStreaming:
            return candidates.join(lookup.rows, column, "left_semi")
        # The salted join reads its input twice. Checkpoint the few candidates to avoid rescanning the text.
        return lookup.join(cut(candidates), "left_semi")

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(self.table, "keyword", size="count(*)")

    @cached_property
    def _bloom(self) -> BloomFilter:
        return BloomFilter(self._lookup.rows, self._lookup.measured["size"])


def tokenize(lines: DataFrame) -> DataFrame:
    """Explode `text` into one row per `token`, with its zero-based `position` in the line."""
    return lines.select(
        "*", F.posexplode(tokens("text")).alias("position", "token")
    ).drop("text")


def filter_keywords(token_rows: DataFrame, keywords: Keywords) -> DataFrame:
    """Keep the rows whose `token` is a keyword, and rename that column to `keyword`."""
    return (
        keywords.keep(token_rows)
        .select(*token_rows.columns)
        .withColumnRenamed("token", "keyword")
    )


def term_frequencies(lines: DataFrame) -> DataFrame:
    """Return the term frequencies `(token, doc, n)` for the whole vocabulary."""
    return tokenize(lines).groupBy("token", "doc").agg(F.count("*").alias("n"))


def keyword_counts(
    lines: DataFrame, keywords: Keywords, per: Iterable[str] = ("doc",)
) -> DataFrame:
    """Return keyword occurrence counts `(keyword, *per, n)`, grouped by document by default."""
    return (
        filter_keywords(tokenize(lines), keywords)
        .groupBy("keyword", *per)
        .agg(F.count("*").alias("n"))
    )


def count_keywords_per_line(lines: DataFrame, keywords: Keywords) -> DataFrame:
    """Return keyword occurrence counts per line as `(keyword, folder, doc, line_id, n)`."""
    return keyword_counts(lines, keywords, per=("folder", "doc", "line_id"))


def build_posting_lists(
    counts: DataFrame, term: str = "keyword", block_size: int = POSTINGS_PER_BLOCK
) -> DataFrame:
    """Return `(term, block_no, postings)`: each term's `(n, doc)` entries, ascending, in bounded-size blocks."""
    return collect_sorted_blocks(counts, term, ["n", "doc"], block_size, "postings")


def format_postings(blocks: DataFrame) -> DataFrame:
    """Format `postings` arrays as `doc n doc n ...` strings."""
    entries = F.transform(
        "postings", lambda entry: F.concat_ws(" ", entry["doc"], entry["n"])
    )
    return blocks.withColumn("postings", F.concat_ws(" ", entries))


def build_index_lines(counts: DataFrame, **sums: Column) -> DataFrame:
    """Return `(keyword, *sums, postings)` with each full posting list as `doc n doc n ...`, sorted by n, then doc."""
    return concat_in_order(
        counts,
        "keyword",
        ["n", "doc"],
        F.concat_ws(" ", "doc", "n"),
        " ",
        "postings",
        **sums,
    )


def build_index_runs(counts: DataFrame) -> DataFrame:
    """Return the postings of `build_index_lines` as sorted runs `(keyword, block_no, postings)`.

    This is the cheapest way to split them, but runs can be any size and block numbers may have gaps.
    """
    runs = concat_sorted_runs(
        counts, "keyword", ["n", "doc"], F.concat_ws(" ", "doc", "n"), " ", "postings"
    )
    return runs.withColumnRenamed("run_no", "block_no")


def build_index_blocks(
    counts: DataFrame, postings_per_line: int = POSTINGS_PER_LINE
) -> DataFrame:
    """Return the postings of `build_index_lines` as bounded-size blocks `(keyword, block_no, postings)`.

    No single task has to collect a keyword's entire posting list.
    """
    return format_postings(build_posting_lists(counts, block_size=postings_per_line))


def build_inverted_index(lines: DataFrame, keywords: Keywords) -> DataFrame:
    """Return `(keyword, postings)` for each keyword that occurs in the text."""
    return build_index_lines(keyword_counts(lines, keywords))


def merge_postings(postings: DataFrame) -> DataFrame:
    """Merge `(keyword, doc, n)` entries from several indexes into `(keyword, docs, hits, postings)`, summing counts."""
    counts = postings.groupBy("keyword", "doc").agg(F.sum("n").alias("n"))
    return build_index_lines(counts, docs=F.lit(1), hits=F.col("n"))


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's line, blank line and token counts, maximum line length and first non-blank line."""
    has_token = F.col("size") > 0
    return (
        lines.withColumn("size", F.size(tokens("text")))
        .groupBy("folder", "doc")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(~has_token).alias("blank_lines"),
            F.sum("size").alias("tokens"),
            F.max(F.coalesce(F.length("text"), F.lit(0))).alias("longest_line"),
            F.min_by("text", F.when(has_token, F.col("line_id"))).alias("first_line"),
        )
    )


def _to_sql_literal(word: str) -> str:
    """Return `word` as a SQL string literal, hex-encoding non-alphanumeric words to avoid escaping."""
    return (
        f"'{word}'" if word.isalnum() else f"CAST(X'{word.encode().hex()}' AS STRING)"
    )
