"""Tests for streaming jobs with late data, duplicates, restarts and a replayed micro-batch."""

from datetime import UTC, date, datetime

import pytest

from tallypath.operators.routes.cities import CityMap
from tallypath.operators.text.index import Keywords
from tallypath.streaming.feeds import read_input_stream
from tallypath.streaming.graph import ShortestDistancesJob, PathRequestsJob
from tallypath.streaming.routes import DailyBestToursJob
from tallypath.streaming.text import (
    KeywordCountsJob,
    KeywordTrendsJob,
    IncrementalIndexJob,
)
from tests.support import collect_sorted

ROAD_EDGES = [("0", "a", 1), ("a", "b", 1), ("0", "b", 5), ("b", "c", 1), ("x", "y", 2)]


def end_of_march_day(day):
    return datetime(2025, 3, day, 23, 59, 59, tzinfo=UTC)


@pytest.fixture
def replay(spark, table, tmp_path):
    """Run a job on two batches, simulating a crash and restart after the first is written but not yet committed."""

    def run(make_job, table_name, first_batch, second_batch):
        input_dir = str(tmp_path / "inbox")
        job_dir = tmp_path / "job"
        table(first_batch, table_name).coalesce(1).write.parquet(input_dir)
        job = make_job(str(job_dir))
        original_store = job.store

        def store_then_fail(batch_df, version):
            original_store(batch_df, version)
            raise ConnectionError("lost before the batch was acknowledged")

        job.store = store_then_fail
        with pytest.raises(Exception, match="lost before the batch"):
            job.catch_up(read_input_stream(spark, input_dir, table_name))
        table(second_batch, table_name).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        job = make_job(str(job_dir))
        job.catch_up(read_input_stream(spark, input_dir, table_name))
        return job

    return run


def test_keyword_counts_are_idempotent_on_replay(spark, replay):
    job = replay(
        lambda path: KeywordCountsJob(spark, path, Keywords.of(spark, ["A", "B"])),
        "corpus_lines",
        [("x", "f", 1, "A A B"), ("x", "f", 2, None)],
        [("x", "g", 0, "A a"), ("y", "f", 0, "B")],
    )
    assert collect_sorted(job.result()) == [("A", "x", 3), ("B", "x", 1), ("B", "y", 1)]


def test_stale_revision_does_not_undo_delete_or_update(spark, replay):
    first_batch = [
        (5, "gone", "f", True, "A", end_of_march_day(9)),
        (6, "x", "f", False, "A B", end_of_march_day(9)),
    ]
    second_batch = [
        (7, "gone", "f", False, "A", end_of_march_day(8)),
        first_batch[1],
        (8, "x", "f", False, "B\nB", end_of_march_day(9)),
    ]
    job = replay(
        lambda path: IncrementalIndexJob(spark, path, Keywords.of(spark, ["A", "B"])),
        "doc_revisions",
        first_batch,
        second_batch,
    )
    assert collect_sorted(job.result()) == [("B", "f", "x", 2, 8)]


def test_trends_deduplicate_revisions_and_include_late_data(spark, replay):
    first_batch = [
        (1, "x", "f", False, "A B A", end_of_march_day(20)),
        (2, "x", "f", True, "A", end_of_march_day(20)),
    ]
    second_batch = [
        first_batch[0],
        (3, "x", "f", False, "A", end_of_march_day(19)),
        (4, "x", "f", False, None, end_of_march_day(2)),
    ]
    job = replay(
        lambda path: KeywordTrendsJob(spark, path, Keywords.of(spark, ["A"]), 2),
        "doc_revisions",
        first_batch,
        second_batch,
    )
    assert collect_sorted(job.result()) == [
        (date(2025, 3, 18), "A", 1, 1),
        (date(2025, 3, 19), "A", 2, 3),
        (date(2025, 3, 20), "A", 1, 2),
    ]


def test_distances_reflect_edge_updates(spark, table, replay):
    first_batch = [
        (1, "a", "b", None, end_of_march_day(9)),
        (2, None, "b", 1, end_of_march_day(9)),
    ]
    second_batch = [
        (3, "a", "b", 0, end_of_march_day(8)),
        (4, "c", "x", 1, end_of_march_day(1)),
        (5, "0", "a", -1, end_of_march_day(9)),
        first_batch[1],
    ]
    edges_df = table(ROAD_EDGES, "graph_edges")
    job = replay(
        lambda path: ShortestDistancesJob(spark, path, edges_df, "0"),
        "edge_updates",
        first_batch,
        second_batch,
    )
    assert collect_sorted(job.result()) == [
        ("0", 0),
        ("a", 1),
        ("b", 5),
        ("c", 6),
        ("x", 7),
        ("y", 9),
    ]
    assert collect_sorted(job.stored.network.rejected.read().select("update_id")) == [
        (2,),
        (5,),
    ]


def test_path_requests_are_answered_exactly_once(spark, table, replay):
    first_batch = [
        (1, "0", "c", end_of_march_day(2)),
        (2, "0", "y", end_of_march_day(2)),
        (3, None, "a", end_of_march_day(2)),
    ]
    second_batch = [
        first_batch[0],
        (4, "0", "a", end_of_march_day(2)),
        (5, "x", "x", end_of_march_day(1)),
        (6, "q", "q", end_of_march_day(2)),
    ]
    job = replay(
        lambda path: PathRequestsJob(spark, path, table(ROAD_EDGES, "graph_edges")),
        "path_requests",
        first_batch,
        second_batch,
    )
    assert collect_sorted(job.answers.read().select("request_id")) == [
        (n,) for n in range(1, 7)
    ]
    assert collect_sorted(job.result()) == [
        (date(2025, 3, 1), "ok", 1, 0, 0),
        (date(2025, 3, 2), "ok", 2, 4, 3),
        (date(2025, 3, 2), "unknown", 2, None, None),
        (date(2025, 3, 2), "unreachable", 1, None, None),
    ]


def test_late_tour_can_clear_record_flag_of_later_day(spark, table, replay):
    cities = CityMap.of(table([("A", 0, 0), ("B", 1, 0), ("C", 3, 0)], "cities"), "ABC")
    first_batch = [
        (5, "ACB", end_of_march_day(1)),
        (6, "BAC", end_of_march_day(2)),
        (7, "ABC", end_of_march_day(3)),
        (8, None, end_of_march_day(4)),
    ]
    second_batch = [
        (9, "CAB", end_of_march_day(1)),
        (1, "CBA", end_of_march_day(3)),
        (2, "ABB", end_of_march_day(3)),
    ]
    job = replay(
        lambda path: DailyBestToursJob(spark, path, cities),
        "tours",
        first_batch,
        second_batch,
    )
    assert collect_sorted(job.result()) == [
        (date(2025, 3, 1), 2, 9, 4_000_000, True),
        (date(2025, 3, 2), 1, 6, 4_000_000, False),
        (date(2025, 3, 3), 2, 1, 3_000_000, True),
    ]
    assert collect_sorted(job.quarantine.read().select("tour_id", "status")) == [
        (2, "repeated_city"),
        (8, "bad_length"),
    ]
