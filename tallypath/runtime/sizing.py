"""Helpers for partition sizing, broadcast thresholds and session-scoped configuration."""

import math
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000

_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Runtime filters add a scan of the state and save no shuffle, since the other join side is already partitioned.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # Reduce planning and codegen time per step, and let identical steps reuse the same compiled class.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # With isolation enabled, each loop session would recompile its classes and start new Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid re-sorting already sorted buckets for every join.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return one partition per core that `row_count` justifies, or more if tasks would exceed `MAX_ROWS_PER_TASK`."""
    effective_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / MIN_ROWS_PER_TASK)
    )
    return max(2, effective_parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if broadcasting is disabled."""
    raw_threshold = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", raw_threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def create_loop_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Clone the session with exactly `partitions` shuffle partitions and adaptive query execution disabled.

    Use this for loops that size and balance their own partitions. Checkpoints only retain their partitioning
    and sort order under these settings, which lets later joins avoid a shuffle. `spark` is not modified.
    """
    return clone_session(
        spark, {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with the config `overrides` applied."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value and (
            key in overrides or session.conf.isModifiable(key)
        ):
            session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return `df` bound to `session`, so that it is planned with that session's configuration."""
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
