"""Test that incremental distance repair avoids recomputing its input and cleans up intermediate files."""

from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from tallypath.jobs.graph import StoredDistances
from tallypath.operators.graph.updates import repair_distances
from tallypath.runtime.lineage import get_checkpoint_folder
from tests.support import collect_sorted
from tests.test_graph import EDGES_SCHEMA


def test_update_batch_leaves_no_intermediate_files(spark, table, tmp_path):
    stored = StoredDistances(spark, str(tmp_path / "roads"), "0")
    stored.load(table([("0", "1", 1), ("1", "2", 1), ("0", "2", 5)], EDGES_SCHEMA))
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    paths_before = set(checkpoint_dir.iterdir())
    stored.apply(
        table([(1, "0", "1", None, datetime(2025, 1, 1, tzinfo=UTC))], "edge_updates")
    )
    assert collect_sorted(stored.distances.read()) == [("0", 0), ("2", 5)]
    assert set(checkpoint_dir.iterdir()) <= paths_before


def test_repair_evaluates_updated_edges_once(spark, table):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda weight: call_count.add(1) or weight, "bigint"
    ).asNondeterministic()
    edges_df = table([("1", "2", 1), ("0", "2", 5)], EDGES_SCHEMA).withColumn(
        "weight", counting_udf("weight")
    )
    distances_df = table(
        [("0", 0), ("1", 1), ("2", 2)], "vertex string, distance bigint"
    )
    changes_df = table(
        [("0", "1", None, 1)],
        "src string, dst string, weight bigint, old_weight bigint",
    )
    assert collect_sorted(
        repair_distances(distances_df, edges_df, changes_df, "0")
    ) == [("0", 0), ("2", 5)]
    assert call_count.value == 2
