import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallypath.llm import context_tree, queries, queries_sql
from tallypath.llm.context_tree import ContextTree
from tallypath.llm.unigrams import UnigramModel
from tests.llm.models import DOCS_SCHEMA, junk, prose, split_words
from tests.support import assert_matches_sql, sort_rows, collect_sorted

TRAINING_TEXTS = [
    prose(1, 150),
    prose(2, 40),
    prose(2, 40),
    "ÄB äb 𐐨\x00",
    "ab" * 200,
    "",
    None,
]
TEXTS = [*TRAINING_TEXTS, prose(3, 30), "a", "zq§", " \t\n", "AB" * 9]


def bit_contexts(text, depth):
    """Yield `(bit prefix, context bytes in reverse order, bit)` for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:i], data[pos - depth : pos][::-1], int(bits[i])) for i in range(8)
        )


class SequentialContextTree:
    """Reference context-tree weighting (CTW) model that, like a compressor, updates one tree path per bit."""

    def __init__(self, texts, depth):
        self.depth, self.counts = depth, Counter()
        self.logs = defaultdict(lambda: (0.0, 0.0, 0.0))
        for text in texts:
            for prefix, context, bit in bit_contexts(text, depth):
                path = self.after(prefix, context, bit)
                self.logs.update(path)
                self.counts.update((node, bit) for node in path)

    def after(self, prefix, context, bit):
        """Return the KT, children and weighted log probabilities of each node on the path after observing `bit`."""
        path, delta = {}, 0.0
        for length in range(self.depth, -1, -1):
            node = prefix, context[:length]
            log_kt, log_children, prev_log_weighted = self.logs[node]
            log_kt += math.log(
                (self.counts[node, bit] + 0.5)
                / (self.counts[node, 0] + self.counts[node, 1] + 1)
            )
            log_weighted = (
                log_kt
                if length == self.depth
                else np.logaddexp(log_kt, log_children + delta) - math.log(2)
            )
            path[node], delta = (
                log_kt,
                log_children + delta,
                log_weighted,
            ), log_weighted - prev_log_weighted
        return path

    def log10(self, text):
        steps = bit_contexts(text, self.depth)
        return sum(
            self.after(*step)[step[0], b""][2] - self.logs[step[0], b""][2]
            for step in steps
        ) / math.log(10)


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_scores_match_sequential_reference(
    table, many_partitions, no_broadcast, monkeypatch, depth
):
    monkeypatch.setattr(context_tree, "WINDOW_BYTES", 37)
    model = ContextTree.fit(table(list(enumerate(TRAINING_TEXTS)), DOCS_SCHEMA), depth)
    reference = SequentialContextTree(TRAINING_TEXTS, depth)
    rows = collect_sorted(
        model.score(table(list(enumerate(TEXTS)), DOCS_SCHEMA), shard_bytes=300)
    )
    assert [row[1] for row in rows] == [len((text or "").encode()) for text in TEXTS]
    assert [row[2] for row in rows] == pytest.approx(
        list(map(reference.log10, TEXTS)), rel=1e-6
    )
    assert [row[3] for row in rows] == pytest.approx(
        [-row[2] / math.log10(2) / (row[1] + 1) for row in rows]
    )


@pytest.mark.parametrize("context", [b"abab", b"zzab", b"zzzz", b"\xff" * 4])
def test_next_byte_probabilities_sum_to_one(spark, table, context):
    model = ContextTree.fit(table(list(enumerate(TRAINING_TEXTS)), DOCS_SCHEMA))
    ngrams_df = spark.range(256).selectExpr(
        f"id + {int.from_bytes(context, 'little') << 8} AS term"
    )
    code_lengths = [
        row.units / context_tree.UNITS_PER_BIT
        for row in model._code_lengths(ngrams_df).collect()
    ]
    assert sum(2**-length for length in code_lengths) == pytest.approx(1)


def test_held_out_prose_compresses_better_than_noise_and_model_grows_with_corpus(table):
    train_df = table([(n, prose(n, 200)) for n in range(60)], DOCS_SCHEMA)
    model = ContextTree.fit(train_df)
    held_out_texts = [prose(100, 200), junk(100, 200), prose(100, 200)[::-1]]
    clean_score, *noisy_scores = (
        row[3]
        for row in collect_sorted(
            model.score(table(list(enumerate(held_out_texts)), DOCS_SCHEMA))
        )
    )
    assert clean_score < 2.5 and min(noisy_scores) > 2 * clean_score
    assert (
        model.grams.count()
        > 2 * ContextTree.fit(train_df.filter("doc_id < 2")).grams.count()
    )


@pytest.mark.parametrize("kind", [ContextTree, UnigramModel])
def test_scores_null_empty_duplicate_and_large_documents(table, kind):
    docs = [
        (1, None),
        (2, ""),
        *[(3, "twice told")] * 2,
        (None, "TWICE told"),
        (4, prose(4, 400_000)),
    ]
    docs_df = table(
        [(*doc, "x", 1) for doc in docs], f"{DOCS_SCHEMA}, score string, rows int"
    )
    scores = [
        row.score
        for row in kind.fit(docs_df)
        .score(docs_df, "score", "rows")
        .sort("doc_id")
        .collect()
    ]
    assert scores[1] == scores[2] and scores[0] == pytest.approx(scores[3]) == scores[4]
    assert len(scores) == len(docs) and scores[5] < -400_000 < max(scores) < 0


def test_empty_tables_and_invalid_depth(table):
    empty_df = table([], DOCS_SCHEMA)
    single_doc_df = table([(1, "abc")], DOCS_SCHEMA)
    assert collect_sorted(ContextTree.fit(empty_df).score(single_doc_df)) == [
        (1, 3, pytest.approx(-32 * math.log10(2)), 8)
    ]
    assert collect_sorted(UnigramModel.fit(empty_df).score(single_doc_df)) == [
        (1, 2, 0, 0, 0)
    ]
    assert (
        ContextTree.fit(single_doc_df).score(empty_df).collect()
        == UnigramModel.fit(single_doc_df).score(empty_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="depth"):
        ContextTree.fit(single_doc_df, depth=7)


@pytest.mark.parametrize("room", [0, 20, 10**6])
def test_unigram_scores_match_reference(table, no_broadcast, monkeypatch, room):
    monkeypatch.setattr("tallypath.llm.unigrams.MAX_BROADCAST_TOKENS", room)
    token_counts = Counter(
        token for text in TRAINING_TEXTS for token in [*split_words(text), None]
    )

    def build_expected_row(doc_id, text):
        counts = np.array([token_counts[token] for token in [*split_words(text), None]])
        score = np.log10(
            (counts + 1) / (token_counts.total() + len(token_counts) + 1)
        ).sum()
        return (
            doc_id,
            len(counts),
            np.count_nonzero(counts),
            pytest.approx(score),
            token_counts.total(),
        )

    model = UnigramModel.fit(
        table(list(enumerate(TRAINING_TEXTS)), DOCS_SCHEMA), fold_case=False
    )
    actual_df = model.score(table(list(enumerate(TEXTS)), DOCS_SCHEMA), shard_bytes=100)
    assert collect_sorted(actual_df) == sort_rows(
        build_expected_row(*doc) for doc in enumerate(TEXTS)
    )


def test_text_likelihoods_query_matches_sql(spark, data_root):
    result_df = queries.text_likelihoods(spark, f"{data_root}/sf0.01")
    assert_matches_sql(
        result_df.select(result_df.columns[:6]),
        queries_sql.WORD_LIKELIHOODS_SQL,
        f"{data_root}/sf0.01",
    )
    median_bits_per_byte = dict(
        result_df.groupBy("held_out").agg({"bits_per_byte": "median"}).collect()
    )
    assert median_bits_per_byte[False] < median_bits_per_byte[True] < 3
