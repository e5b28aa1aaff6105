import random

import numpy as np
import pytest

from tallypath.llm import near_duplicates, queries, queries_sql
from tallypath.llm.bands import FALSE_NEGATIVE_RATE, Bands
from tallypath.llm.components import connected_components
from tallypath.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import models
from tests.llm.models import DOCS_SCHEMA, prose
from tests.support import assert_matches_sql, collect_sorted


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["one", "other"])
    return " ".join(words)


def test_connected_components_with_chain_star_and_degenerate_edges(table):
    chain = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 80)),
        (90, 91),
        (91, 90),
    ]
    components_df = connected_components(
        table([*edges, (95, 95), (96, None)], "src bigint, dst bigint")
    )
    assert dict(components_df.collect()) == models.components(
        {node for edge in edges for node in edge}, edges
    )


def test_matches_brute_force_on_chains_boilerplate_and_large_clusters(
    table, no_broadcast
):
    rng = random.Random(2)
    texts = [
        apply_random_edits(prose(1, 120), rng.randrange(1, 5), rng) for _ in range(60)
    ]
    texts += [f"{prose(2, 90)} {prose(100 + n, 4 + n)}" for n in range(30)]
    texts += [make_numbered_words(9 * n, 9 * n + 100) for n in range(8)]
    # Sharing 8 of 10 shingles meets the Jaccard threshold exactly; 15 of 19 falls just below it.
    texts += [
        make_numbered_words(500, 511),
        make_numbered_words(500, 513),
        make_numbered_words(600, 618),
        make_numbered_words(600, 622),
    ]
    texts += [
        None,
        "",
        " \t",
        " \t",
        "Ab c",
        "aB\n c ",
        "ab",
        "É x",
        "é x",
        "a\xa0b",
        "a b",
        "z " * 50,
        "Z " * 4,
    ]
    texts += [prose(3, 40_000), prose(3, 39_000), *[prose(4, 30)] * 40]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups_df = near_duplicate_groups(
        table(docs, DOCS_SCHEMA).repartition(3), SimilarityConfig(words=4)
    )
    assert collect_sorted(groups_df) == models.near_duplicate_groups(docs, 4)


@pytest.mark.parametrize("members", [10, 40_000, 10**7])
def test_sets_at_threshold_share_expected_number_of_band_keys(members):
    bands = Bands.for_crowd(members, 80)
    rng = np.random.default_rng(members)
    unions = rng.integers(-(2**63), 2**63, (200, 100))
    key_pairs = zip(bands.keys_of(unions[:, :90]), bands.keys_of(unions[:, 10:]))
    shared_counts = [np.count_nonzero(left == right) for left, right in key_pairs]
    assert (1 - 0.8**bands.rows) ** bands.keys <= FALSE_NEGATIVE_RATE
    assert min(shared_counts) > 0 and np.mean(shared_counts) == pytest.approx(
        bands.keys * 0.8**bands.rows, rel=0.06
    )
    assert np.var(shared_counts) < 1.3 * np.mean(shared_counts)


def test_splits_large_templated_cluster_without_losing_matches(table, monkeypatch):
    rng = random.Random(3)
    comparisons = []
    original_without_crowds = near_duplicates._without_crowds

    def record_comparisons(posting_lists, *args):
        result = original_without_crowds(posting_lists, *args)
        comparisons.extend([posting_lists.comparisons, result.comparisons])
        return result

    overrides = {
        "MIN_CROWD": 20,
        "COMPARISONS_PER_ENTRY": 1,
        "FIRST_TRIES": 1,
        "GROWTH": 512,
        "_without_crowds": record_comparisons,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(near_duplicates, name, value)
    monkeypatch.setattr("tallypath.llm.bands.SMALL_CROWD", 8)
    words = [
        [f"w{i}" if i % 10 != 5 else f"w{i}{rng.choice('abc')}" for i in range(140)]
        for _ in range(700)
    ]
    docs = list(enumerate(map(" ".join, words)))
    expected = models.near_duplicate_groups(docs, 4)
    assert (
        collect_sorted(
            near_duplicate_groups(table(docs, DOCS_SCHEMA), SimilarityConfig(words=4))
        )
        == expected
    )
    assert (
        20 < sum(not is_kept for *_, is_kept in expected) < 200
        and comparisons[1] < comparisons[0] / 2
    )


def test_null_ids_duplicate_rows_and_extra_columns(table):
    text_a, text_b = prose(1, 80), prose(2, 80)
    docs = [
        (None, text_a),
        (7, f"{text_a} more"),
        (7, f"{text_a} more"),
        (9, text_a),
        (None, text_b),
        (3, None),
        (4, None),
    ]
    name_collision_df = table(
        [(*doc, "k", 1) for doc in docs], f"{DOCS_SCHEMA}, key string, rank int"
    )
    assert collect_sorted(
        near_duplicate_groups(name_collision_df).drop("n_shingles")
    ) == [
        *[(None, None, True), (None, 7, False), (3, 3, True), (4, 4, True)],
        *[(7, 7, True), (7, 7, True), (9, 7, False)],
    ]
    assert collect_sorted(drop_near_duplicates(name_collision_df)) == [
        (*docs[i], "k", 1) for i in (4, 5, 6, 1)
    ]


def test_empty_table_and_invalid_config(table):
    assert near_duplicate_groups(table([], DOCS_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_query_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir),
        queries_sql.NEAR_DUPLICATES_SQL,
        data_dir,
    )
