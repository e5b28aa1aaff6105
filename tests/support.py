"""Helpers for comparing results."""

import time
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest


@contextmanager
def settings(spark, overrides):
    original = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original.items():
            spark.conf.set(name, value)


@contextmanager
def counting_shuffles(spark):
    """Yield a list that, on exit, holds the number of shuffles registered inside the block."""
    sc = spark.sparkContext._jsc.sc()
    shuffle_count = []
    start_id = sc.newShuffleId()
    yield shuffle_count
    shuffle_count.append(sc.newShuffleId() - start_id - 1)


@contextmanager
def measuring_shuffles(spark):
    """Yield a dict that, on exit, holds the block's shuffle write rows and bytes, task count and task result bytes."""
    sc, metrics = spark.sparkContext._jsc.sc(), {}
    tracker = spark.sparkContext.statusTracker()
    job_tag = f"measured-{time.time_ns()}"
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    sc.listenerBus().waitUntilEmpty()
    job_ids = sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics["rows"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics["tasks"] = sum(stage.numCompleteTasks() for stage in stages)
    metrics["result_bytes"] = sum(stage.resultSize() for stage in stages)


def list_shuffles_on_disk(spark, at_most=None, besides=frozenset()):
    """Return the shuffle IDs with files on disk. Cleanup is asynchronous, so poll briefly until `at_most` or fewer remain."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    for _ in range(30):
        filenames = (
            path.name
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        )
        shuffle_ids = {name.split("_")[1] for name in filenames} - besides
        if at_most is None or len(shuffle_ids) <= at_most:
            break
        time.sleep(0.1)
    return shuffle_ids


def get_executed_plan(df):
    """Return the physical plan text and the number of rows each of its shuffles has written so far."""
    shuffle_row_counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    plan_text = stack[0].toString()
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffle_row_counts.append(
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return plan_text, shuffle_row_counts


def collect_sorted(df):
    """Collect a DataFrame's rows as tuples, ordered by `sort_rows`."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_files(root, contents):
    for name, text in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def assert_matches_sql(df, sql, data_dir):
    """Assert that `df` has the same columns, types and rows as `sql` run in DuckDB on the tables in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    actual = conn.from_arrow(df.toArrow())
    expected = conn.sql(sql)
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    actual_rows = actual.order("ALL").fetchall()
    expected_rows = expected.order("ALL").fetchall()
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
