from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallypath.llm import queries
from tallypath.llm.packing import (
    DEFAULT_COSTS,
    best_fit_decreasing,
    pack_documents,
    pack_items,
)
from tests.llm.models import DOCS_SCHEMA, prose, split_words
from tests.support import collect_sorted

COSTS = {8: 12, 16: 18, 32: 40}


def assert_valid_packing(rows, costs):
    """Assert that chunks are contiguous and each sequence uses the smallest capacity that fits them."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
        assert row.n_tokens == len(split_words(row.text))
    for chunks in sequences.values():
        *offsets, used_tokens = accumulate(
            (chunk.n_tokens for chunk in chunks), initial=0
        )
        assert [chunk.offset for chunk in chunks] == offsets
        assert {chunk.capacity for chunk in chunks} == {
            min(length for length in costs if length >= used_tokens)
        }


def test_best_fit_known_examples():
    # 20 needs a bin of 32. 13 opens a bin of 16 (lowest cost per token), and 3 goes there as the tightest fit.
    assert best_fit_decreasing([20, 13, 8, 3], COSTS) == (
        [0, 1, 0, 1],
        [0, 0, 20, 13],
        [32, 16],
    )
    # The last item opens a smaller bin because no other items remain to fill a larger one.
    assert best_fit_decreasing([13, 5], COSTS) == ([0, 1], [0, 0], [16, 8])
    # The first bin opens with capacity 10 and is downsized because no other item fits in it.
    assert best_fit_decreasing([6, 6], {6: 7, 10: 10}) == ([0, 1], [0, 0], [6, 6])


@given(st.lists(st.integers(1, 32), max_size=40), st.tuples(*[st.integers(1, 50)] * 3))
def test_best_fit_matches_linear_scan(sizes, bin_costs):
    sizes, costs, bins, expected_placements = (
        sorted(sizes, reverse=True),
        dict(zip((8, 16, 32), bin_costs)),
        [],
        [],
    )
    for i, size in enumerate(sizes):
        free_space = {
            bin_id: length - sum(items)
            for bin_id, (length, items) in enumerate(bins)
            if length - sum(items) >= size
        }
        if not free_space:
            lengths = [length for length in costs if length >= size]
            bins.append(
                (
                    min(
                        lengths,
                        key=lambda length: costs[length] / min(length, sum(sizes[i:])),
                    ),
                    [],
                )
            )
        bin_id = min(free_space, key=free_space.get, default=len(bins) - 1)
        expected_placements.append((bin_id, sum(bins[bin_id][1])))
        bins[bin_id][1].append(size)
    *placements, capacities = best_fit_decreasing(sizes, costs)
    assert list(zip(*placements)) == expected_placements
    assert capacities == [
        min((length for length in costs if length >= sum(items)), key=costs.get)
        for _, items in bins
    ]


def test_splits_very_long_text_with_default_lengths(table):
    text = prose(1, 100_000)
    rows = pack_documents(table([(1, text)], DOCS_SCHEMA)).orderBy("piece").collect()
    assert_valid_packing(rows, DEFAULT_COSTS)
    assert len(rows) == 13 and "".join(row.text for row in rows) == text


def test_every_token_is_packed_exactly_once(table, no_broadcast):
    docs = [(n, prose(n, 1 + n % 19)) for n in range(60)] + [
        (None, " a\tb \n"),
        (61, f"\n {prose(1, 1000)} "),
    ]
    edge_cases = [(70, None), (71, ""), (72, " \n"), *[(5, docs[5][1])] * 30]
    name_collision_df = table(
        [(*doc, 1, 2) for doc in docs + edge_cases],
        f"{DOCS_SCHEMA}, item int, n_tokens int",
    )
    packed_df = pack_documents(name_collision_df, COSTS, shard_items=25)
    rows = packed_df.collect()
    texts = defaultdict(str)
    assert_valid_packing(rows, COSTS)
    for row in sorted(rows, key=lambda row: row.piece):
        texts[row.doc_id, row["copy"]] += row.text
    assert texts == {(doc_id, 0): text for doc_id, text in docs} | {
        (5, copy_index): docs[5][1] for copy_index in range(31)
    }
    assert collect_sorted(
        pack_documents(name_collision_df.repartition(5), COSTS, shard_items=25)
    ) == collect_sorted(packed_df)


def test_empty_table_and_oversized_item(table):
    assert pack_documents(table([], DOCS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="fits no permitted length"):
        pack_items(table([("a", 33)], "item string, n_tokens int"), COSTS)


def test_low_padding_on_sample_data(spark, data_root):
    rows = queries.packed_sequences(spark, f"{data_root}/sf0.01").collect()
    texts = (
        queries.read(spark, f"{data_root}/sf0.01", "documents").select("text").collect()
    )
    assert_valid_packing(rows, DEFAULT_COSTS)
    total_tokens = sum(row.n_tokens for row in rows)
    assert total_tokens == sum(len(split_words(row.text)) for row in texts)
    assert total_tokens > 0.95 * sum(
        {row.sequence_id: row.capacity for row in rows}.values()
    )
