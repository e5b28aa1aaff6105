"""Read and write Parquet tables bucketed by key columns.

Joins and aggregations on the key avoid a shuffle, and filters on a single key benefit from bucket pruning.
Spark stores bucketing metadata in its catalog, so each folder is temporarily registered as an external table.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallypath.runtime import files


def write_bucketed_table(
    df: DataFrame, path: str, key_cols: Sequence[str], num_buckets: int
) -> None:
    """Write a bucketed table, failing if `path` exists. Each task writes one file per bucket it has rows for."""
    files.raise_if_exists(df.sparkSession, path)
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.write.bucketBy(num_buckets, *key_cols).sortBy(*key_cols)
        writer.saveAsTable(
            table_name, "parquet", path=files.qualify_path(df.sparkSession, path)
        )


def read_bucketed_table(
    spark: SparkSession,
    path: str,
    schema: str,
    key_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a table written by `write_bucketed_table` in any session. `key_cols` and `num_buckets` must match."""
    with _temp_table_name(spark) as table_name:
        key_cols_sql = ", ".join(key_cols)
        storage_clause = f"USING parquet CLUSTERED BY ({key_cols_sql}) SORTED BY ({key_cols_sql}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) {storage_clause} LOCATION :path",
            {"path": files.qualify_path(spark, path)},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Dropping an external table does not affect its files or the DataFrames that read them.
    """
    table_name = f"tallypath_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
