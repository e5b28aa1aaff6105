import random
import re

import numpy as np
import pytest

from tallypath.llm import quality_rules, queries
from tallypath.llm.quality_rules import (
    LabelModel,
    Rule,
    with_quality_metrics,
    with_quality_verdicts,
)
from tallypath.runtime.lineage import materialize
from tests.llm.models import DOCS_SCHEMA, base_quality_metrics, junk, prose
from tests.support import sort_rows, collect_sorted

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_metrics_match_brute_force(table):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a a",
        "a a a a",
        "a b c a b c d",
        "x\r\nx\nx\n\n\n \n ",
        "😀é\xa0<#> \x0b\x0c|",
    ]
    texts += [
        "".join(rng.choices(["a", "B", " ", "\n", "*"], k=200)) for _ in range(20)
    ] + [prose(1, 100_000)]
    docs = [*enumerate(texts), (None, "a b"), (None, "a b")]
    metrics_df = with_quality_metrics(
        table(
            [(*doc, "x", "y") for doc in docs],
            f"{DOCS_SCHEMA}, n_words string, row string",
        )
    )
    assert collect_sorted(
        metrics_df.select("doc_id", "row", *BASE_METRIC_COLUMNS)
    ) == sort_rows((n, "y", *base_quality_metrics(t)) for n, t in docs)


def test_recovers_rule_accuracies_without_labels(table):
    rng = random.Random(2)
    accuracy_on_good = [0.95, 0.9, 0.7, 0.97]
    accuracy_on_bad = [0.9, 0.7, 0.6, 0.8]

    def simulate_votes(is_good):
        label = 1 if is_good else -1
        votes = [
            label if rng.random() < accuracy else -label
            for accuracy in (accuracy_on_good if is_good else accuracy_on_bad)
        ]
        return [vote * (rng.random() < 0.8) for vote in votes]

    votes_df = table(
        [simulate_votes(rng.random() < 0.7) for _ in range(20_000)],
        "a int, b int, c int, d int",
    )
    model = LabelModel.fit(
        votes_df, [Rule(name, f"{name} < 0", f"{name} > 0") for name in "abcd"]
    )
    assert [model.good_share, *model.on_good, *model.on_bad] == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.03
    )


@pytest.mark.parametrize("n_junk", [0, 4, 40, 300])
def test_drops_junk_but_keeps_documents_failing_one_weak_rule(table, n_junk):
    texts = [prose(n, 60 + n) for n in range(200)] + [
        prose(n, 200) + "\nHome" * 4 for n in range(6)
    ]
    texts += [junk(n, 60 + n) for n in range(n_junk)] + [
        prose(0, 49),
        prose(0, 60) * 2,
        None,
    ]
    metrics_df = materialize(with_quality_metrics(table(enumerate(texts), DOCS_SCHEMA)))
    filtered_df = with_quality_verdicts(metrics_df, LabelModel.fit(metrics_df)).where(
        "kept"
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(206))


def test_fit_matches_per_document_expectation_maximisation(table):
    rng = np.random.default_rng(4)
    prior_weight = quality_rules.PRIOR_WEIGHT
    votes = rng.choice([1, 1, -1], (400, 1)) * rng.choice(
        [1, 0, -1], (400, 3), p=[0.7, 0.2, 0.1]
    )
    priors = (
        quality_rules.PRIOR_GOOD_SHARE,
        quality_rules.PRIOR_ON_GOOD,
        quality_rules.PRIOR_ON_BAD,
    )
    good_share, accuracy_on_good, accuracy_on_bad = priors
    for _ in range(2000):
        joint_good = good_share * (
            accuracy_on_good ** (votes > 0) * (1 - accuracy_on_good) ** (votes < 0)
        ).prod(axis=1)
        joint_bad = (1 - good_share) * (
            accuracy_on_bad ** (votes < 0) * (1 - accuracy_on_bad) ** (votes > 0)
        ).prod(axis=1)
        p_good = joint_good / (joint_good + joint_bad)
        p_bad = joint_bad / (joint_good + joint_bad)
        soft_counts = (
            (p_good.sum(), 400),
            (p_good @ (votes > 0), p_good @ abs(votes)),
            (p_bad @ (votes < 0), p_bad @ abs(votes)),
        )
        good_share, accuracy_on_good, accuracy_on_bad = (
            (hits + prior_weight * prior) / (n + prior_weight)
            for (hits, n), prior in zip(soft_counts, priors)
        )
    votes_df = table(votes.tolist(), "a int, b int, c int")
    model = LabelModel.fit(
        votes_df, [Rule(name, f"{name} < 0", f"{name} > 0") for name in "abc"]
    )
    assert [model.good_share, *model.on_good, *model.on_bad] == pytest.approx(
        [good_share, *accuracy_on_good, *accuracy_on_bad], abs=1e-4
    )
    assert [
        row[0] for row in votes_df.select(model.probability()).collect()
    ] == pytest.approx(p_good, abs=1e-4)


def test_posterior_threshold_is_inclusive(table):
    metrics_df = with_quality_metrics(table([(1, prose(1, 80))], DOCS_SCHEMA))
    assert collect_sorted(
        with_quality_verdicts(metrics_df, LabelModel([], 0.5, [], [])).select(
            "quality", "kept"
        )
    ) == [(0.5, True)]


def test_empty_table_and_no_python_udfs_in_plan(spark, table):
    metrics_df = with_quality_metrics(table([], DOCS_SCHEMA))
    model = LabelModel.fit(metrics_df)
    assert with_quality_verdicts(metrics_df, model).collect() == []
    filtered_df = with_quality_verdicts(
        with_quality_metrics(spark.range(3).selectExpr("string(id) AS text")), model
    ).where("kept")
    assert not re.search(
        "Python|Arrow|Pandas",
        filtered_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_query_matches_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = queries.read(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    labelled_df = queries.read(spark, data_dir, "documents").join(labels, "doc_id")
    for row in (
        queries.quality_verdicts(spark, data_dir).join(labelled_df, "doc_id").collect()
    ):
        assert tuple(row[name] for name in BASE_METRIC_COLUMNS) == base_quality_metrics(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (row.label == 1 and not row.base_failed)
