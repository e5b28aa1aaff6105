"""Test the shared ordering and join operators on groups that span many partitions."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallypath.operators import ordering
from tallypath.operators.joins import Lookup
from tests.support import sort_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")

_random = random.Random(1)
# One hot key, whose positions cross block boundaries at every level, and two small groups.
POSITIONS = {
    "hot": sorted(
        {
            *range(4000, 4200),
            *(_random.randrange(-(2**50), 2**50) for _ in range(50)),
            2**32,
            2**32 - 1,
        }
    ),
    "pair": [-1, 0],
    "single": [7],
}
ROWS = [
    (group, position, _random.randrange(-9, 10))
    for group, positions in POSITIONS.items()
    for position in positions
]


@pytest.fixture
def values(table):
    return table(
        random.Random(2).sample(ROWS, len(ROWS)), "key string, at bigint, value bigint"
    )


def rows_by_group():
    return [[row for row in ROWS if row[0] == group] for group in POSITIONS]


def test_ranks_are_consecutive_across_partitions(values):
    expected = [
        (*row, rank)
        for rank, row in enumerate(sorted(ROWS, key=lambda row: (-row[2], *row)))
    ]
    assert collect_sorted(
        ordering.with_global_rank(values, [F.desc("value"), "key", "at"])
    ) == sort_rows(expected)


@pytest.mark.parametrize("count", [0, 1, 2, 100, len(ROWS) - 1, len(ROWS)])
def test_top_n_condition_is_exact_with_tied_values(table, count):
    rows = [(value, number) for number, (_, _, value) in enumerate(ROWS)]
    df = table(rows, "value bigint, number bigint")
    is_top_n = ordering.top_n_condition(df, ["value", "number"], count, len(rows))
    assert collect_sorted(df.filter(is_top_n)) == sorted(rows)[:count]


def test_top_n_condition_is_exact_despite_sketch_error(spark):
    size, count = 200_003, 77_777
    df = spark.range(size, numPartitions=7).selectExpr(
        f"{2**60} + id * 7919 % {size} AS value"
    )
    top_n_df = df.filter(ordering.top_n_condition(df, ["value"], count, size))
    assert top_n_df.agg(F.count("*"), F.max("value")).first() == (
        count,
        2**60 + count - 1,
    )


def test_running_totals_carry_across_partition_boundaries(values):
    expected = [
        (*row, total)
        for rows in rows_by_group()
        for row, total in zip(rows, accumulate(r[2] for r in rows))
    ]
    assert (
        collect_sorted(
            ordering.with_running_totals(values, ["key"], ["at"], total=F.col("value"))
        )
        == expected
    )


@pytest.mark.parametrize("aggregate", [sum, min, max])
def test_preceding_aggregates_carry_across_block_boundaries(values, aggregate):
    expected = [
        (*row, aggregate(r[2] for r in rows[:n]) if n else None)
        for rows in rows_by_group()
        for n, row in enumerate(rows)
    ]
    assert (
        collect_sorted(
            ordering.with_preceding_aggregate(
                values, ["key"], "at", aggregate.__name__, "value", "before"
            )
        )
        == expected
    )


def test_concat_preserves_order_across_partitions(values):
    result_df = ordering.concat_in_order(
        values, "key", ["at"], F.col("at").cast("string"), ",", "text", size=F.lit(1)
    )
    assert collect_sorted(result_df) == [
        (group, len(positions), ",".join(map(str, positions)))
        for group, positions in POSITIONS.items()
    ]


def test_all_blocks_except_last_are_full(values):
    blocks_df = ordering.collect_sorted_blocks(
        values, "key", ["at"], 9, "entries"
    ).select("key", "block_no", "entries.at")
    expected = [
        (key, n // 9, positions[n : n + 9])
        for key, positions in POSITIONS.items()
        for n in range(0, len(positions), 9)
    ]
    assert collect_sorted(blocks_df) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(table, values, no_broadcast, how):
    facts_df = values.union(
        table([(None, 0, 0), (None, 0, 0)], "key string, at bigint, value bigint")
    )
    names_df = table(
        [("hot", "a"), ("hot", "b"), ("pair", "c"), ("unused", "d"), (None, "e")],
        "key string, name string",
    )
    lookup = Lookup(names_df, "key")
    assert not lookup.is_small
    assert collect_sorted(lookup.join(facts_df, how)) == collect_sorted(
        facts_df.join(names_df, "key", how)
    )


def test_hot_key_with_duplicate_rows_is_spread_across_partitions(spark, no_broadcast):
    facts_df = spark.range(6000).selectExpr("if(id % 3 = 0, id, 0) AS key")
    joined_df = Lookup(spark.range(6000).toDF("key"), "key").join(facts_df)
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert sum(partition_sizes.values()) == 6000
    assert max(partition_sizes.values()) < 3000


def test_lookup_is_broadcast_only_if_measured_size_is_small(spark):
    assert Lookup(spark.range(10), "id").is_small
    assert not Lookup(
        spark.range(11).selectExpr("id", "repeat('x', 1024 * 1024) AS text"), "id"
    ).is_small
