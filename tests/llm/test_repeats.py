import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallypath.llm import queries
from tallypath.llm.repeats import ShardingConfig, remove_repeats
from tallypath.llm.suffix_arrays import (
    SortedRun,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from tests.llm import models
from tests.llm.models import DOCS_SCHEMA, prose
from tests.support import collect_sorted

BYTE_FRAGMENTS = [b"a", b"b", b"\0", b"\xff", b"ab" * 12]
TINY_SHARDS = ShardingConfig(
    block_bytes=3000, section_bytes=64, input_bytes_per_shard=1500, copies_per_shard=1
)
LOW_FAN_IN_SHARDS = TINY_SHARDS._replace(fan_in=3)


def collect_results(trimmed_df):
    return {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in trimmed_df.collect()
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1), st.sampled_from([8, 20, 100])
)
def test_suffix_and_lcp_arrays_match_brute_force(fragments, depth):
    text = b"".join(fragments)
    data = np.frombuffer(text, np.uint8)
    padded = text + bytes(depth)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [padded[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == [0, *expected_lcp]


def test_merge_runs_keeps_earliest_occurrence():
    left = SortedRun(
        np.array([b"aa", b"cc", b"dd"]), np.array([[1, 5], [2, 0], [3, 3]])
    )
    right = SortedRun(
        np.array([b"aa", b"bb", b"cc", b"dd", b"ee"]),
        np.array([[1, 4], [7, 7], [9, 0], [3, 3], [8, 8]]),
    )
    merged, duplicate_positions = merge_runs(left, right)
    assert merged.windows.tolist() == [b"aa", b"bb", b"cc", b"dd", b"ee"]
    assert merged.places.tolist() == [
        [1, 4],
        [7, 7],
        [2, 0],
        [3, 3],
        [8, 8],
    ] and duplicate_positions.tolist() == [[1, 5], [9, 0]]


@pytest.mark.parametrize(
    ("length", "sharding"),
    [
        (100, ShardingConfig()),
        (100, TINY_SHARDS),
        (9, TINY_SHARDS),
        (100, LOW_FAN_IN_SHARDS),
    ],
)
def test_matches_brute_force(table, length, sharding):
    rng, passage = random.Random(length), prose(0, 60)
    texts = [
        f"{prose(n, 30)} {passage[rng.randrange(90) :]} {prose(-n, 20)}"
        for n in range(1, 25)
    ]
    texts += [None, "", "x" * 99, "x" * 100, "x" * 101, "ab" * 400, "\0" * 150]
    texts += [texts[3], texts[3][:150], texts[3][150:]]
    texts += [
        f"{prose(77, 40)}é{passage}è" * 2,
        f"©{passage}ç",
        "".join(rng.choices("ab", k=500)),
    ]
    docs = [*zip(rng.sample(range(-50, 50), len(texts)), texts), (None, texts[0])]
    assert collect_results(
        remove_repeats(table(docs, DOCS_SCHEMA).repartition(3), length, sharding)
    ) == models.remove_repeated_spans(docs, length)


def test_very_long_text(table):
    docs = [(1, prose(1, 30_000) + prose(1, 9_000)), (2, prose(1, 30_000)[70_000:])]
    assert collect_results(
        remove_repeats(table(docs, DOCS_SCHEMA))
    ) == models.remove_repeated_spans(docs, 100)


def test_preserves_valid_utf8_and_extra_columns(table):
    passage = prose(5, 40)
    docs = [
        (1, f"é{passage}è"),
        (1, f"é{passage}è"),
        (2, f"a©{passage}çb"),
        (2, f"a©{passage}çb"),
        (3, None),
    ]
    name_collision_df = table(
        [(*doc, 7, "x", 8) for doc in docs],
        f"{DOCS_SCHEMA}, ordinal int, spans string, `a.b` int",
    )
    result_df = remove_repeats(
        name_collision_df.repartition(4), sharding=TINY_SHARDS
    ).drop("spans", "kept_bytes")
    assert collect_sorted(result_df) == [(*docs[0], 7, 8)] * 2 + [
        (2, "ab", 7, 8)
    ] * 2 + [(3, None, 7, 8)]


def test_empty_table(table):
    assert remove_repeats(table([], DOCS_SCHEMA)).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    docs = (
        queries.read(spark, f"{data_root}/sf0.001", "documents")
        .select("doc_id", "text")
        .collect()
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in docs}
    assert collect_sorted(queries.repeated_passages(spark, f"{data_root}/sf0.001")) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in models.remove_repeated_spans(
            docs, 100
        ).items()
    ]
