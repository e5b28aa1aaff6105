"""Tests for checkpointing, session configuration and versioned tables."""

import pytest

from tallypath.runtime import files, lineage, sizing
from tallypath.sources import versioned
from tallypath.sources.versioned import VersionedTable
from tests.support import collect_sorted, settings

SCHEMA = "key string, n bigint"


def test_checkpoints_are_written_to_configured_directory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(lineage.CHECKPOINT_SETTING, str(tmp_path))
    retained_df = lineage.cut(session.range(5))
    released_df = lineage.cut(session.range(3))
    assert len(list(tmp_path.glob("*/rdd-*"))) == 2
    lineage.release(released_df)
    assert len(list(tmp_path.glob("*/rdd-*"))) == 1
    assert retained_df.count() == 5
    with pytest.raises(ValueError, match="made in this run"):
        lineage.release(session.range(2).checkpoint())


def test_lazy_checkpoints_write_no_extra_files(spark):
    checkpoint_dir = lineage.get_checkpoint_folder(spark)
    count_before = len(files.list_child_names(spark, checkpoint_dir))
    assert (
        lineage.cut(
            lineage.checkpoint_lazily(lineage.checkpoint_lazily(spark.range(4)))
        ).count()
        == 4
    )
    assert len(files.list_child_names(spark, checkpoint_dir)) <= count_before + 1


def test_release_deletes_materialized_files(spark):
    materialized_df, metrics = lineage.materialize_with_metrics(
        spark.range(4), size="count(*)"
    )
    paths = materialized_df.inputFiles()
    lineage.release(materialized_df)
    assert (
        metrics["size"] == 4
        and paths
        and not any(files.exists(spark, path) for path in paths)
    )


def test_loop_session_inherits_config_without_modifying_parent(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "123456"}):
        conf_before = spark.conf.getAll
        loop_session = sizing.create_loop_session(spark, 11)
        assert (
            sizing.bind_to_session(spark.range(50).selectExpr("id % 20"), loop_session)
            .distinct()
            .rdd.getNumPartitions()
            == 11
        )
        assert loop_session.conf.get("spark.sql.files.maxPartitionBytes") == "123456"
        assert spark.conf.getAll == conf_before


def test_partition_count_scales_with_row_count(spark):
    assert sizing.choose_partition_count(spark, 0) == 2
    assert (
        sizing.choose_partition_count(spark, 10**12) * sizing.MAX_ROWS_PER_TASK
        >= 10**12
    )


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("123b", 123), ("2k", 2048), ("10MB", 10 * 1024**2)],
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert sizing.get_broadcast_threshold(spark) == limit


def test_merge_upserts_deletes_and_compacts_into_snapshot(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_MERGES", 2)
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert collect_sorted(versioned_table.read()) == []
    versioned_table.replace(table([("a", 1), ("b", 2)], SCHEMA), 0)
    for version, changes in enumerate(
        [[("a", None), ("c", 3)], [("a", 4), ("c", 5)], [("b", None)]], start=1
    ):
        versioned_table.merge(table(changes, SCHEMA), version, delete_if="n IS NULL")
    assert collect_sorted(versioned_table.read(1)) == [("b", 2), ("c", 3)]
    assert collect_sorted(versioned_table.read(2)) == [("a", 4), ("b", 2), ("c", 5)]
    assert collect_sorted(versioned_table.read()) == [("a", 4), ("c", 5)]
    assert len(list(tmp_path.glob("v*-full-*"))) == 2


def test_replayed_and_uncommitted_versions_are_ignored(spark, table, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA)
    versioned_table.append(table([("a", 1)], SCHEMA), 1)
    versioned_table.append(table([("a", 1)], SCHEMA), 1)
    table([("lost", 9)], SCHEMA).write.parquet(
        str(tmp_path / "v000000000002-append-crashed")
    )
    assert (
        versioned_table.latest_version(),
        collect_sorted(versioned_table.read()),
    ) == (1, [("a", 1)])
    versioned_table.append(table([("b", 2)], SCHEMA), 2)
    assert collect_sorted(versioned_table.read()) == [("a", 1), ("b", 2)]


def test_appends_are_compacted_and_earlier_versions_stay_readable(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "APPENDS_PER_FOLD", 2)
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA)
    versioned_table.append(table([("replaced", 1)], SCHEMA), 1)
    versioned_table.replace(table([("a", 2)], SCHEMA), 2)
    for version in (3, 4, 4, 5, 7, 8, 9):
        versioned_table.append(table([("a", version)], SCHEMA), version)
    for version in (4, 7, 9):
        assert collect_sorted(versioned_table.read(version)) == [
            ("a", n) for n in range(2, version + 1) if n != 6
        ]
    assert {
        path.split("/")[-2].split("-")[1]
        for path in versioned_table.read().inputFiles()
    } == {"full", "append8", "append"}
