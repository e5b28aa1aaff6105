"""Read folders of UTF-8 text files into DataFrames with one row per line."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallypath.operators.joins import Lookup
from tallypath.runtime import files
from tallypath.runtime.lineage import cut
from tallypath.runtime.sizing import bind_to_session, clone_session

# A corpus has many small files. With Spark's defaults, each task would read only 32 files and the listing would
# collect every block location on the driver. Values set explicitly on the session take precedence.
_SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.sources.ignoreDataLocality": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def open_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Return a text scan of `path`. Files are listed eagerly; pass the result as `scan` to reuse the listing."""
    overrides = {
        key: value
        for key, value in _SMALL_FILE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    return clone_session(spark, overrides).read.text(path, recursiveFileLookup=True)


def scan_lines(
    spark: SparkSession,
    path: str,
    file_filter: Column | str = "true",
    scan: DataFrame | None = None,
) -> DataFrame:
    """Read every line of the file or folder tree at `path` as `(folder, doc, split_start, sequence, text)`.

    Lines end at LF, CR or CRLF. `doc` is the base name and `folder` is relative to `path`; names that
    start with `_` or `.` are skipped. Large files are read in parallel splits, and `(split_start, sequence)`
    gives the line order within a file. Empty files produce no rows. As usual in Spark, compression is inferred
    from the extension (e.g. `notes.gz`), and file names containing a colon cannot be read. Files whose `_metadata`
    does not match `file_filter` are pruned without being opened.
    """
    return (
        (scan or spark.read.text(path, recursiveFileLookup=True))
        .filter("left(_metadata.file_name, 1) NOT IN ('_', '.')")
        .filter(file_filter)
        .select(
            *file_name_columns(spark, path),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("sequence"),
            F.col("value").alias("text"),
        )
    )


def file_name_columns(spark: SparkSession, path: str) -> tuple[Column, Column]:
    """Return the `folder` and `doc` columns for a scan of the files under `path`."""
    return _relative_folder(
        "_metadata.file_path", files.qualify_path(spark, path)
    ), _decode_path("_metadata.file_name").alias("doc")


def list_files(
    spark: SparkSession, path: str, scan: DataFrame | None = None
) -> DataFrame:
    """Return `(folder, doc)` for every file under `path`, including empty files, named as in `scan_lines`."""
    files_df = files.list_input_files(scan or open_corpus(spark, path), spark)
    doc_col = _decode_path("substring_index(uri, '/', -1)").alias("doc")
    return files_df.select(
        _relative_folder("uri", files.qualify_path(spark, path)), doc_col
    ).filter("left(doc, 1) NOT IN ('_', '.')")


def read_corpus(
    spark: SparkSession, path: str, scan: DataFrame | None = None
) -> DataFrame:
    """Read lines as `(doc, folder, line_id, text)`, with `line_id` starting at 0 in each file.

    Each split is numbered independently and offset by the line count of the preceding splits, so no single
    task has to process all of a large file.
    """
    lines_df = bind_to_session(
        cut(scan_lines(spark, path, scan=scan or open_corpus(spark, path))), spark
    )
    split_key = ["folder", "doc", "split_start"]
    preceding_window = (
        Window.partitionBy("folder", "doc")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        lines_df.groupBy(*split_key)
        .agg(F.count("*").alias("size"), F.min("sequence").alias("first"))
        .select(
            *split_key,
            (
                F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
                - F.col("first")
            ).alias("shift"),
        )
    )
    return (
        Lookup(offsets_df, *split_key)
        .join(lines_df)
        .selectExpr("doc", "folder", "sequence + shift AS line_id", "text")
    )


def _relative_folder(path_expr: str, root: str) -> Column:
    return F.regexp_extract(
        F.substr(_decode_path(path_expr), F.lit(len(root) + 2)), "(?s)^(.*)/", 1
    ).alias("folder")


def _decode_path(path_expr: str) -> Column:
    """Decode a percent-encoded path. Spark leaves '+' unencoded, so escape it or url_decode would return a space."""
    return F.expr(
        f"if(contains({path_expr}, '%'), url_decode(replace({path_expr}, '+', '%2B')), {path_expr})"
    )
