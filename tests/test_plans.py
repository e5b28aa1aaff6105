"""Test the physical plan properties that scalability depends on, and recovery from lost shuffle output."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallypath.operators.graph.distances import DISTANCE_LABELS
from tallypath.operators.graph.network import Network
from tallypath.operators.text.index import build_index_lines, build_inverted_index
from tallypath.plans import graph, routes, text
from tallypath.runtime import sizing


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_index_prunes_columns_and_filters_before_shuffle(spark, data_dir, plan_of):
    index_df = build_inverted_index(
        text.corpus(spark, data_dir), text.keywords(spark, data_dir)
    )
    _, before_shuffle = plan_of(index_df).rsplit("Exchange hashpartitioning", 1)
    assert "partial_count" in before_shuffle
    assert "INSET" in before_shuffle
    assert "ReadSchema: struct<doc:string,text:string>" in before_shuffle


def test_sorted_postings_are_partitioned_by_block_not_keyword_alone(
    spark, data_dir, plan_of
):
    plan = plan_of(text.keyword_index(spark, data_dir))
    (keyword_exchange,) = (
        line for line in plan.splitlines() if "hashpartitioning(keyword" in line
    )
    assert "block_no" in keyword_exchange


def test_posting_counts_are_shuffled_once_before_formatting(
    table, plan_of, no_broadcast
):
    counts_df = table(
        [("TCP", "a.txt", 2), ("TCP", "b.txt", 1)],
        "keyword string, doc string, n bigint",
    )
    formatted_plan, postings_plan = plan_of(build_index_lines(counts_df)).split(
        "MapInArrow"
    )
    assert (formatted_plan.count("Exchange"), postings_plan.count("Exchange")) == (1, 1)
    assert "rangepartitioning" in postings_plan


@pytest.mark.parametrize(
    "query",
    [text.keyword_statistics, text.keyword_concordance, text.approx_frequent_phrases],
)
def test_text_is_tokenized_once(spark, data_dir, plan_of, query):
    assert plan_of(query(spark, data_dir)).count("regexp_extract_all") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        text.keyword_top_documents(spark, data_dir)
    )


def test_invalid_road_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    assert "GreaterThanOrEqual(weight,0)" in plan_of(
        graph.load_road_edges(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query", [routes.tour_lengths, routes.swap_mutation, routes.complement_tours]
)
def test_per_tour_queries_do_not_shuffle(spark, data_dir, plan_of, query):
    assert "Exchange" not in plan_of(query(spark, data_dir))


@pytest.mark.parametrize("rows_per_task", [10**6, 100], ids=["as laid out", "outgrown"])
def test_search_step_shuffles_neither_edges_nor_state(
    spark, data_dir, plan_of, monkeypatch, rows_per_task
):
    network = Network(graph.load_road_edges(spark, data_dir))
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", rows_per_task)
    state_df = next(
        network.searching(
            network.seeds({"distance": "0"}), DISTANCE_LABELS, steps_per_save=2
        )
    ).state
    assert (state_df.rdd.getNumPartitions() > 2) == (rows_per_task == 100)
    assert "Exchange" not in plan_of(network._follow(network._loop_arcs, state_df))


def test_term_frequencies_are_range_partitioned_by_token(
    spark, data_dir, many_partitions
):
    token_files_df = text.term_frequencies(spark, data_dir).selectExpr(
        "token", "input_file_name() AS file"
    )
    ranges = sorted(
        row[1:]
        for row in token_files_df.groupBy("file")
        .agg(F.min("token"), F.max("token"))
        .collect()
    )
    assert len(ranges) > 1 and all(
        prev[1] <= curr[0] for prev, curr in pairwise(ranges)
    )


def test_search_recovers_from_loss_of_all_shuffle_output(spark, table):
    network = Network(
        table([(str(n), str(n + 1), 2) for n in range(14)], "graph_edges")
    )
    spark_env = spark._jsc.sc().env()
    for progress in network.searching(
        network.seeds({"distance": "0"}), DISTANCE_LABELS
    ):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert dict(progress.state.drop("active").collect()) == {
        str(n): 2 * n for n in range(15)
    }
