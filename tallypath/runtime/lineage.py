"""Checkpoint and materialize intermediate results so that they survive executor loss.

All data is written to the shared folder configured by `spark.checkpoint.dir`.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallypath.runtime import files
from tallypath.runtime.buckets import read_bucketed_table, write_bucketed_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each DataFrame saved by this run to its folder. `release` only deletes these folders.
_owned_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Folders written so far within the innermost active `materialize_with_cleanup` call, if any.
_scoped_folders: ContextVar[list[str]] = ContextVar("steps")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            files.qualify_path(spark, configured_dir) + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tallypath-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder without creating it."""
    return f"{get_checkpoint_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary path from `new_scratch_path` and delete it on exit."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        _delete_folder(spark, path)


def cut(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` with an eager, reliable checkpoint, preserving partitioning and order."""
    get_checkpoint_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    return _register_folder(
        checkpointed_df,
        checkpointed_df._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get(),
    )


def checkpoint_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and delete its shuffle files immediately instead of waiting for garbage collection."""
    checkpointed_df = cut(rows)
    clean_shuffle_files(rows)
    return checkpointed_df


def clean_shuffle_files(*dfs: DataFrame) -> None:
    """Delete the shuffle files of DataFrames previously passed to `cut`. Spark recomputes them if needed."""
    for df in dfs:
        df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)


@contextmanager
def sweeping(private_session: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup for table writes in `private_session`."""
    previous_value = private_session.conf.get(SHUFFLE_CLEANUP_SETTING)
    private_session.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        private_session.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and evaluate the SQL aggregates in `metrics` in the same pass."""
    observed_df, observation = _observe(rows, metrics)
    return cut(observed_df), observation.get


def checkpoint_with_metrics_and_clean_shuffle(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `checkpoint_with_metrics`, but also delete the shuffle files of `rows` immediately."""
    observed_df, observation = _observe(rows, metrics)
    return checkpoint_and_clean_shuffle(observed_df), observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df, metrics = checkpoint_with_metrics(rows, size="count(*)")
    return checkpointed_df, metrics["size"]


def checkpoint_lazily(rows: DataFrame) -> DataFrame:
    """Truncate the query plan without executing it, so that a loop plans each step only once.

    Spark writes only the last checkpoint of a job, so this writes no files when followed by `cut`.
    """
    return rows.checkpoint(eager=False)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` as Parquet and read them back.

    A checkpoint inherits its plan's size estimate, which repeated self-joins square on every iteration
    until planning stalls. Reading from Parquet resets the estimate to the actual size.
    """
    path = new_scratch_path(rows.sparkSession, "parked")
    rows.write.parquet(path)
    return _register_folder(
        rows.sparkSession.read.schema(rows.schema).parquet(path), path
    )


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_fn`, then delete the intermediates it saved with `cut` or `materialize`."""
    intermediate_folders = []
    reset_token = _scoped_folders.set(intermediate_folders)
    try:
        df = build_fn()
    finally:
        _scoped_folders.reset(reset_token)
    materialized_df = materialize(df)
    for folder in intermediate_folders:
        _delete_folder(df.sparkSession, folder)
    return materialized_df


def exclude_from_cleanup(saved_df: DataFrame) -> DataFrame:
    """Prevent the enclosing `materialize_with_cleanup` call, if any, from deleting the files of `saved_df`."""
    if _owned_folders[saved_df] in _scoped_folders.get([]):
        _scoped_folders.get().remove(_owned_folders[saved_df])
    return saved_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate the SQL aggregates in `metrics` in the same pass."""
    observed_df, observation = _observe(rows, metrics)
    return materialize(observed_df), observation.get


def materialize_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Materialize `rows` as a bucketed table so that repeated joins and aggregations on `key` avoid a shuffle."""
    path = new_scratch_path(rows.sparkSession, "bucketed")
    write_bucketed_table(rows, path, [key], buckets)
    bucketed_df = read_bucketed_table(
        rows.sparkSession, path, rows.schema.toNullable().toDDL(), [key], buckets
    )
    return _register_folder(bucketed_df, path)


def release(*saved_dfs: DataFrame) -> None:
    """Delete the files written by `cut` or `materialize` for DataFrames that will not be read again."""
    for saved_df in saved_dfs:
        if saved_df not in _owned_folders:
            raise ValueError(
                "Only what `cut` or `park` made in this run can be released."
            )
        _delete_folder(saved_df.sparkSession, _owned_folders.pop(saved_df))


def _register_folder(saved_df: DataFrame, folder: str) -> DataFrame:
    _owned_folders[saved_df] = folder
    _scoped_folders.get([]).append(folder)
    return saved_df


def _delete_folder(spark: SparkSession, owned_folder: str) -> None:
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, owned_folder)
    filesystem.delete(hadoop_path, True)


def _observe(rows: DataFrame, metrics: dict[str, str]) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
        ),
        observation,
    )
