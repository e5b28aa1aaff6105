"""Jobs that build and maintain keyword indexes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallypath.operators.joins import Lookup
from tallypath.operators.ordering import latest_per_key
from tallypath.operators.text import index
from tallypath.operators.text.index import Keywords
from tallypath.operators.text.positions import FILE_KEY
from tallypath.runtime import files
from tallypath.runtime.lineage import cut, checkpoint_with_metrics, release
from tallypath.sources import index_files
from tallypath.sources.corpus_files import (
    list_files,
    open_corpus,
    read_corpus,
    scan_lines,
)
from tallypath.sources.tables import SCHEMAS, write_table
from tallypath.sources.versioned import VersionedTable

# Indexes up to this size have their lines assembled in memory, which is faster than starting the streaming writer.
MAX_ASSEMBLED_BYTES = 32 * 1024**2


def index_folder(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    keywords: Keywords | Iterable[str],
    postings_per_line: int | None = None,
) -> DataFrame:
    """Index the text files under `input_path` into the new folder `output_path` and return the written index.

    By default each keyword is written as one line of unbounded length. For readers that cannot handle long
    lines, set `postings_per_line` to split a keyword's postings across consecutive lines.
    """
    keyword_set = (
        keywords if isinstance(keywords, Keywords) else Keywords.of(spark, keywords)
    )
    if keyword_set.is_empty:
        raise ValueError("Give at least one keyword.")
    files.raise_if_exists(spark, output_path)
    counts = index.keyword_counts(scan_lines(spark, input_path), keyword_set)
    if postings_per_line is None:
        runs, metrics = checkpoint_with_metrics(
            index.build_index_runs(counts),
            size="coalesce(sum(octet_length(postings)), 0)",
        )
        is_small = metrics["size"] <= MAX_ASSEMBLED_BYTES
        index_files.write_index(
            index_files.concat_posting_blocks(runs) if is_small else runs, output_path
        )
        release(runs)
    else:
        index_files.write_index(
            index.build_index_blocks(counts, postings_per_line),
            output_path,
            line_per_block=True,
        )
    return index_files.read_index(spark, output_path)


def load_corpus(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Write the text files under `input_path` to a table of numbered lines and return a summary per file.

    Empty files have no rows in the table and get an all-zero summary.
    """
    files.raise_if_exists(spark, table_path)
    scan = open_corpus(spark, input_path)
    lines = read_corpus(spark, input_path, scan).to(
        StructType.fromDDL(SCHEMAS["corpus_lines"])
    )
    summaries = index.summarize_files(write_table(lines, table_path))
    return (
        list_files(spark, input_path, scan).join(summaries, FILE_KEY, "full").fillna(0)
    )


def merge_archive(
    spark: SparkSession, archive_path: str, output_path: str, quarantine_path: str
) -> DataFrame:
    """Merge the index files of earlier runs, one folder per run, into one index in the same format.

    Lines are deduplicated within each run. Malformed lines are written to `quarantine_path` along with
    their run. Returns `(keyword, docs, hits, postings)`.
    """
    files.raise_if_exists(spark, output_path)
    lines = cut(index_files.read_archive(spark, archive_path).distinct())
    write_table(lines.filter(~index_files.is_valid_line("line")), quarantine_path)
    merged = cut(index.merge_postings(index_files.parse_postings(lines)))
    index_files.write_index(merged, output_path)
    return merged


class StoredIndex:
    """Keyword counts per file, updated incrementally by merging whole-file revisions.

    The `winners` table tracks each file's latest revision, including deletions, so late-arriving and
    duplicate revisions have no effect.
    """

    def __init__(self, spark: SparkSession, path: str, keywords: Keywords):
        self.keywords = keywords
        self.counts = VersionedTable(
            spark,
            f"{path}/counts",
            "keyword string, folder string, doc string, n bigint, revision_id bigint",
            ["keyword", *FILE_KEY],
        )
        self.winners = VersionedTable(
            spark,
            f"{path}/winners",
            "folder string, doc string, changed_at timestamp, revision_id bigint",
            FILE_KEY,
        )

    def load(self, lines: DataFrame) -> None:
        """Store the keyword counts of a corpus as version 0."""
        counts = index.keyword_counts(lines, self.keywords, per=FILE_KEY)
        self.counts.replace(counts.withColumn("revision_id", F.lit(None)), 0)

    def apply(self, revisions: DataFrame, version: int | None = None) -> None:
        """Merge `revisions` as `version`, which defaults to the next version. Only changed files are read."""
        if version is None:
            version = max(self.winners.latest_version(), 0) + 1
        order_cols = ["changed_at", "revision_id"]
        stored_revisions = self.winners.read(version - 1).select(
            *FILE_KEY, F.struct(*order_cols).alias("known")
        )
        new_revisions = cut(
            latest_per_key(revisions, FILE_KEY, order_cols)
            .join(stored_revisions, FILE_KEY, "left")
            .filter(F.col("known").isNull() | (F.struct(*order_cols) > F.col("known")))
        )
        texts = new_revisions.filter("NOT deleted").selectExpr(
            *FILE_KEY, "revision_id", "body AS text"
        )
        new_counts = index.keyword_counts(
            texts, self.keywords, per=[*FILE_KEY, "revision_id"]
        )
        stale_counts = Lookup(new_revisions.select(*FILE_KEY), *FILE_KEY).join(
            self.counts.read(version - 1), "left_semi"
        )
        changes = new_counts.join(
            stale_counts.select(*self.counts.key), self.counts.key, "full"
        )
        # Write `winners` last: the version is not considered committed until that table is updated.
        self.counts.merge(changes, version, delete_if="n IS NULL")
        self.winners.merge(new_revisions, version)

    def changes_since(self, version: int) -> DataFrame:
        """Return `(keyword, doc, old_n, new_n)`: each document's counts at `version` and now, or 0 if absent."""
        before = self.counts.read(version).selectExpr(
            "keyword", "doc", "n AS old_n", "0L AS new_n"
        )
        after = self.counts.read().selectExpr(
            "keyword", "doc", "0L AS old_n", "n AS new_n"
        )
        totals = [F.sum(name).alias(name) for name in ("old_n", "new_n")]
        return before.union(after).groupBy("keyword", "doc").agg(*totals)
