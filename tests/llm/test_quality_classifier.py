import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallypath.llm import quality_classifier, queries
from tallypath.llm.batches import HASH_MULTIPLIER, split_words
from tallypath.llm.quality_classifier import QualityModel, extract_text_features
from tallypath.runtime.lineage import materialize
from tests.llm.models import DOCS_SCHEMA, junk, prose
from tests.support import collect_sorted


@pytest.mark.parametrize("good_share", [0.3, 0.85])
def test_learns_without_negative_examples(table, good_share):
    n_good = int(600 * good_share)
    docs = [
        (n, (prose if n < n_good else junk)(n, 40 + n * 7 % 200)) for n in range(600)
    ]
    features_df = materialize(extract_text_features(table(docs, DOCS_SCHEMA)))
    model = QualityModel.fit(
        features_df.filter(f"doc_id < {n_good} AND doc_id % 3 = 0"),
        features_df,
        max_rows=400,
    )
    assert model.prior == pytest.approx(good_share, abs=0.06)
    scores = features_df.select("doc_id", model.score()).collect()
    assert (
        np.mean([(score >= 0.5) == (doc_id < n_good) for doc_id, score in scores])
        >= 0.97
    )


def test_scores_edge_case_rows(table):
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "word"),
        *[(4, prose(4, 90))] * 2,
        (5, prose(5, 200_000)),
    ]
    features_df = materialize(
        extract_text_features(
            table([(*doc, "x") for doc in docs], f"{DOCS_SCHEMA}, features string")
        )
    )
    model = QualityModel.fit(features_df.filter("doc_id = 4"), features_df)
    scores = [
        score
        for _, score in collect_sorted(features_df.select("doc_id", model.score()))
    ]
    assert len(scores) == len(docs) and all(0 <= score <= 1 for score in scores)
    assert scores[1] == scores[2] == scores[3] < 0.5 < scores[4] == scores[5]


def test_no_positive_examples(table):
    empty_df = extract_text_features(table([], DOCS_SCHEMA))
    single_row_df = extract_text_features(table([(1, "a b")], DOCS_SCHEMA))
    assert empty_df.collect() == []
    assert (
        single_row_df.select(QualityModel.fit(empty_df, single_row_df).score()).first()[
            0
        ]
        == 0.5
    )


def test_held_out_accuracy_on_sample_data(spark, data_root):
    labels = queries.read(spark, f"{data_root}/sf0.01", "labels")
    rows = (
        queries.quality_scores(spark, f"{data_root}/sf0.01")
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            >= 0.93
        )


def test_large_duplicate_group_is_sampled_proportionally(spark):
    features_df = spark.range(9000).selectExpr(
        "id AS doc_id", "array(double(if(id % 3 = 0, -1, id))) AS features"
    )
    sample = np.array(
        quality_classifier._sample_rows(features_df, 1500)["features"].to_pylist()
    )
    assert len(sample) == 1500 and 0.28 < (sample == -1).mean() < 0.39


def test_rejects_scrambled_text_and_batches_cover_all_unlabelled_rows(
    table, monkeypatch
):
    def make_scrambled_text(seed):
        """Return prose under a random letter substitution, which leaves its structural features unchanged."""
        letters = "".join(random.Random(seed).sample(string.ascii_lowercase, 26))
        return prose(seed, 120).translate(
            str.maketrans(string.ascii_letters, letters + letters.upper())
        )

    def record_batch_size(positive_stats, unlabelled_stats, prior):
        batch_sizes.append(unlabelled_stats[0])
        return original_gradient(positive_stats, unlabelled_stats, prior)

    batch_sizes = []
    original_gradient = quality_classifier._risk_gradient
    monkeypatch.setattr(quality_classifier, "_risk_gradient", record_batch_size)
    features_df = materialize(
        extract_text_features(
            table(
                [
                    (n, prose(n, 120) if n % 4 else make_scrambled_text(n))
                    for n in range(900)
                ],
                DOCS_SCHEMA,
            )
        )
    )
    train_df = features_df.filter("doc_id < 600")
    model = QualityModel.fit(
        train_df.filter("doc_id % 4 = 1"), train_df, max_rows=140, batch_rows=200
    )
    assert sum(batch_sizes[:3]) == 600 and max(batch_sizes) < 300
    scores = (
        features_df.filter("doc_id >= 600").select("doc_id", model.score()).collect()
    )
    assert (
        np.mean([(score >= 0.5) == (doc_id % 4 > 0) for doc_id, score in scores])
        >= 0.97
    )


@pytest.mark.parametrize(("shift", "is_negative"), [(0, False), (-9, True)])
def test_gradient_matches_finite_differences(shift, is_negative):
    rng, prior = np.random.default_rng(5), 0.6
    positives = rng.normal(size=(30, 4))
    unlabelled = rng.normal(size=(50, 4)) + shift
    weights = rng.uniform(0.1, 0.3, 4)

    def objective(w):
        def loss(rows, label):
            return np.mean([1 / (1 + np.exp(label * row @ w)) for row in rows])

        negative_risk = loss(unlabelled, -1) - prior * loss(positives, -1)
        assert (negative_risk < 0) == is_negative
        return (
            -negative_risk
            if is_negative
            else prior * loss(positives, 1) + negative_risk
        )

    expected = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    stats = (
        quality_classifier._acceptance_stats(rows, weights)
        for rows in (positives, unlabelled)
    )
    assert quality_classifier._risk_gradient(*stats, prior) == pytest.approx(
        expected, abs=1e-8
    )


def test_hashed_ngrams_match_reference_counts():
    texts = pa.array(["", "a", "Abab é", prose(1, 300), "xy"])
    features = quality_classifier._extract_content_features(
        texts, split_words(texts)
    ).reshape(len(texts), 3, 256)
    for data, histograms in zip(
        (text.encode().lower() for text in texts.to_pylist()), features
    ):
        for size in (2, 3):
            ngrams = [
                int.from_bytes(data[i : i + size], "little")
                for i in range(len(data) - size + 1)
            ]
            counts = Counter(ngram * HASH_MULTIPLIER % 2**64 >> 56 for ngram in ngrams)
            frequencies = [
                counts[bucket] / max(len(ngrams), 1) for bucket in range(256)
            ]
            assert list(histograms[size - 1]) == [
                round(255 * frequency**0.5) for frequency in frequencies
            ]


def test_null_labels_are_not_treated_as_positives(spark, table, tmp_path):
    table([(0, "a b", None, None, None)], queries.SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table([(0, None, None), (None, 1, 0)], queries.SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted(
        queries.quality_scores(spark, str(tmp_path)).drop("held_out")
    ) == [(0, 0.5, 1)]
