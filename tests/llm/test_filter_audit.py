import random
import re
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pytest

from tallypath.llm import queries, queries_sql
from tallypath.llm.filter_audit import FILTERS, audit_filters, flag_filter_failures
from tallypath.llm.term_matrix import TermMatrix
from tests.llm.models import DOCS_SCHEMA, junk, prose, split_words
from tests.support import assert_matches_sql, sort_rows, collect_sorted


def numbered(n_distinct, total):
    return " ".join(f"w{n % n_distinct}" for n in range(total))


# For each filter threshold, one text meets it exactly and one misses it by one.
BOUNDARY_TEXTS = [
    *map(numbered, (49, 50, 64, 65), (49, 50, 100, 100)),
    "A" + "𐐨" * 19,
    "AÄ" + "x" * 17,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \x0b",
    "a b a\x1cb",
    "Case case CASE",
    "a|b",
    prose(1, 300_000),
]
EDGE_CASE_DOCS = [
    *enumerate(
        [
            *BOUNDARY_TEXTS,
            *EDGE_CASE_TEXTS,
            *(junk(n, 60) for n in range(8)),
            *[prose(2, 70)] * 150,
        ]
    ),
    *[(-1, prose(3, 55))] * 2,
    (None, prose(3, 55)),
    (None, "alone"),
]


def test_term_matrix_uses_global_term_ids(table, many_partitions, no_broadcast):
    matrix = TermMatrix.build(table(EDGE_CASE_DOCS, DOCS_SCHEMA), shard_bytes=2000)
    vocabulary = sorted(
        {word for _, text in EDGE_CASE_DOCS for word in split_words(text)}
    )
    assert collect_sorted(matrix.dictionary) == list(
        zip(vocabulary, range(len(vocabulary)))
    )
    shards = matrix.shards.collect()
    actual = [
        (
            row.doc_id,
            [
                (vocabulary[term_id], n)
                for term_id, n in zip(indices[start:end], counts[start:end])
            ],
        )
        for shard in shards
        for indices, counts in [
            (
                np.frombuffer(shard.indices, np.int64),
                np.frombuffer(shard.counts, np.int32),
            )
        ]
        for row, (start, end) in zip(shard.rows, pairwise(shard.indptr), strict=True)
    ]
    assert len(shards) > 10
    assert sort_rows(actual) == sort_rows(
        (doc_id, sorted(Counter(split_words(text)).items()))
        for doc_id, text in EDGE_CASE_DOCS
    )
    expected_cells = sort_rows(
        (doc_id, vocabulary.index(word), n) for doc_id, row in actual for word, n in row
    )
    assert collect_sorted(matrix.cells()) == expected_cells


def test_term_id_assignment_does_not_shuffle_shards(table, capsys):
    TermMatrix.build(table(EDGE_CASE_DOCS[:3], DOCS_SCHEMA)).shards.explain()
    shard_side_plan = (
        capsys.readouterr()
        .out.split("FlatMapCoGroupsInArrow")[1]
        .split("Bucketed: true")[0]
    )
    assert "FileScan" in shard_side_plan and "Exchange" not in shard_side_plan


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_failure_flags_match_reference(request, table, large):
    if large:
        request.getfixturevalue("no_broadcast")

    def expected_flags(doc_id, text):
        words, text = split_words(text), text or ""
        same_text_ids = [
            other_id
            for other_id, other_text in EDGE_CASE_DOCS
            if (other_text or "") == text and other_id is not None
        ]
        has_excess_uppercase = 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)
        is_duplicate = any(
            doc_id is None or other_id < doc_id for other_id in same_text_ids
        )
        has_symbol = bool(set(text) & set("#$%&*|"))
        return (
            doc_id,
            "x",
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            has_excess_uppercase,
            has_symbol,
            is_duplicate,
        )

    docs = table(
        [(*doc, "x", 1, 2) for doc in EDGE_CASE_DOCS],
        f"{DOCS_SCHEMA}, digest string, A int, n_words int",
    )
    assert collect_sorted(flag_filter_failures(docs, "digest")) == sort_rows(
        expected_flags(*doc) for doc in EDGE_CASE_DOCS
    )


def test_audit_matches_brute_force_over_all_filter_orders(table):
    rng = random.Random(0)
    filter_names = ["short", "dull", "copy"]
    flags = [True, False, False, None]
    docs = [
        dict(zip(["part", *filter_names, "good"], [part, *rng.choices(flags, k=4)]))
        for part in ["a", "a", None] * 40
    ]
    docs.append({"part": "clean", **dict.fromkeys([*filter_names, "good"], False)})
    steps, shapley = [], Counter()
    for part in ("a", None, "clean"):
        part_docs = [doc for doc in docs if doc["part"] == part]
        for order in permutations(filter_names):
            remaining = part_docs
            for step, name in enumerate(order, start=1):
                failing, removed = (
                    [doc for doc in subset if doc[name]]
                    for subset in (part_docs, remaining)
                )
                remaining = [doc for doc in remaining if not doc[name]]
                n_exclusive = sum(
                    sum(bool(doc[other]) for other in filter_names) == 1
                    for doc in failing
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    n_exclusive,
                )
                steps.append(
                    (
                        name,
                        part,
                        ",".join(order),
                        step,
                        *counts,
                        sum(bool(doc["good"]) for doc in removed),
                    )
                )
                shapley[name, part] += len(removed)
    schema = "part string, short boolean, dull boolean, copy boolean, good boolean"
    audit_df = audit_filters(
        table([tuple(doc.values()) for doc in docs], schema), filter_names, ["good"]
    )
    assert collect_sorted(audit_df) == sort_rows(
        (*step[1:], shapley[step[:2]]) for step in steps
    )


def test_empty_table_and_empty_filter_list(table):
    failures_df = flag_filter_failures(table([], f"{DOCS_SCHEMA}, part string"), "part")
    assert audit_filters(failures_df, FILTERS).collect() == []
    with pytest.raises(ValueError, match="1 to 6 filters"):
        audit_filters(failures_df, [])


def test_query_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        queries.filter_interactions(spark, data_dir),
        queries_sql.FILTER_INTERACTIONS_SQL,
        data_dir,
    )
