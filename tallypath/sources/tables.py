"""Schemas of the Parquet tables used by the built-in queries, and helpers for reading and writing tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallypath.runtime import files

SCHEMAS = {
    "adjacency_lines": "line_id bigint, line string",
    "archive_lines": "run_id bigint, line string",
    "cities": "city string, x int, y int",
    "corpus_lines": "doc string, folder string, line_id bigint, text string",
    "doc_revisions": (
        "revision_id bigint, doc string, folder string, deleted boolean, body string, changed_at timestamp"
    ),
    "documents": "doc_id bigint, text string",
    "edge_updates": "update_id bigint, src string, dst string, weight int, changed_at timestamp",
    "graph_edges": "src string, dst string, weight int",
    "index_keywords": "keyword string",
    "path_requests": "request_id bigint, start_vertex string, end_vertex string, requested_at timestamp",
    "route_stops": "route_id bigint, stop_no bigint, x int, y int, vertex string",
    "saved_searches": "search_id bigint, terms string, without_terms string",
    "ticket_lines": "line_id bigint, text string",
    "tours": "tour_id bigint, itinerary string, submitted_at timestamp",
    "trip_requests": "request_id bigint, start_vertex string, end_vertex string, requested_at timestamp",
}

# Spark's default minimum input split size.
MIN_SPLIT_BYTES = 4 * 1024**2


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    schemas: Mapping[str, str] = SCHEMAS,
) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` using its schema from `schemas`.

    If `spread` is set, a table with too few input splits to use every core is repartitioned, which speeds up
    expensive per-row work. Larger tables are never shuffled here.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(schemas[name]).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if spread and files.get_total_bytes(spark, path) < num_cores * MIN_SPLIT_BYTES:
        return df.repartition(num_cores)
    return df


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid the Python tasks that a list would require."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_table(df: DataFrame, path: str, *sort_cols: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back. Fails if `path` exists.

    Sorting each file by `sort_cols` lets later lookups skip pages using min/max statistics.
    """
    (df.sortWithinPartitions(*sort_cols) if sort_cols else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
