import os

import pytest

from tallypath.runtime.session import build_session
from tallypath.sources.tables import SCHEMAS, create_local_table
from tests.support import settings

TEST_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "3",
    # Small Arrow batches and a time zone far from UTC expose code that depends on batch size or session time zone.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "101",
    "spark.sql.session.timeZone": "Pacific/Auckland",
    # The tests run thousands of tiny jobs, so these settings trade throughput for lower per-job overhead.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "128k",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and either a DDL schema or a table name in `SCHEMAS`."""
    return lambda rows, schema: create_local_table(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins use the same strategy as on large data."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with settings(spark, overrides):
        yield
