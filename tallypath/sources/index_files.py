"""Read and write inverted index text files, with one `keyword<TAB>doc n doc n ...` line per keyword."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypath.runtime import files
from tallypath.sources.corpus_files import scan_lines
from tallypath.sources.index_sink import IndexSink

# Possessive quantifiers keep matching iterative, which avoids a stack overflow on very long lines.
VALID_LINE_PATTERN = r"\A\S++\t\S++ [0-9]{1,9}+(?: \S++ [0-9]{1,9}+)*+\z"


def write_index(index_df: DataFrame, path: str, line_per_block: bool = False) -> None:
    """Write `(keyword, postings)` rows as text files, each sorted by keyword. Fails if `path` exists.

    A keyword may span multiple rows ordered by `block_no`. Its blocks are streamed into a single line of unbounded
    length, or into consecutive lines if `line_per_block` is set. On file systems that only Spark can access, each
    line is built in memory and is limited to 2 GB.
    """
    spark = index_df.sparkSession
    files.raise_if_exists(spark, path)
    if "block_no" not in index_df.columns:
        _write_lines(index_df.sortWithinPartitions("keyword"), path)
        return
    sorted_df = (
        index_df.repartition("keyword")
        .sortWithinPartitions("keyword", "block_no")
        .select("keyword", "postings")
    )
    if line_per_block:
        _write_lines(sorted_df, path)
    elif files.opens_in_tasks(spark, path):
        spark.dataSource.register(IndexSink)
        sorted_df.write.save(
            files.qualify_path(spark, path), IndexSink.name(), "append"
        )
    else:
        write_index(concat_posting_blocks(index_df), path)


def concat_posting_blocks(blocks_df: DataFrame) -> DataFrame:
    """Concatenate each keyword's blocks in `block_no` order into one `(keyword, postings)` row."""
    postings_expr = F.expr(
        "concat_ws(' ', sort_array(collect_list(struct(block_no, postings))).postings) AS postings"
    )
    return blocks_df.groupBy("keyword").agg(postings_expr)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the `(keyword, postings)` rows written by `write_index`."""
    fields = F.split("value", "\t", 2)
    return spark.read.text(path).select(
        fields[0].alias("keyword"), fields[1].alias("postings")
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived index runs as `(run, line)` rows. Each directory under `path` is one run."""
    return scan_lines(spark, path).select(
        F.substring_index("folder", "/", 1).alias("run"), F.col("text").alias("line")
    )


def is_valid_line(line_col: str) -> Column:
    """Check that a line consists of exactly a keyword, a tab and one or more `doc n` pairs."""
    return F.coalesce(F.col(line_col).rlike(VALID_LINE_PATTERN), F.lit(False))


def parse_postings(lines_df: DataFrame) -> DataFrame:
    """Parse the `line` column into one `(keyword, doc, n)` row per posting, skipping malformed lines."""
    fields = F.col("fields")
    return (
        lines_df.filter(is_valid_line("line"))
        .select(F.split("line", "[\t ]").alias("fields"))
        .select(
            "fields",
            F.explode(F.sequence(F.lit(1), F.size(fields) - 1, F.lit(2))).alias("at"),
        )
        .selectExpr(
            "fields[0] AS keyword", "fields[at] AS doc", "bigint(fields[at + 1]) AS n"
        )
    )


def _write_lines(df: DataFrame, path: str) -> None:
    df.select(F.concat_ws("\t", "keyword", "postings")).write.text(path)
