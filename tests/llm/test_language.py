import math
from collections import Counter

import numpy as np
import pytest

from tallypath.llm import queries
from tallypath.llm.language import LanguageModel
from tallypath.llm.shards import collect_frequent_terms
from tests.llm.models import DOCS_SCHEMA, prose
from tests.support import collect_sorted

LABELLED_SCHEMA = "text string, lang string"


def extract_terms(word, size):
    """Return the space-padded word's character n-grams, or the word itself if `size` is 0."""
    return (
        [f" {word} "[i : i + size] for i in range(len(word) + 3 - size)]
        if size
        else [word]
    )


def brute_force_classify(training, texts):
    """Yield `(language, score)` per text, computed in floating point. Texts must be lowercase letters and spaces."""
    languages = sorted({lang for _, lang in training})
    counts = {size: {lang: Counter() for lang in languages} for size in (0, 4, 3, 2, 1)}
    for text, lang in training:
        for size, by_language in counts.items():
            by_language[lang].update(
                term for word in text.split() for term in extract_terms(word, size)
            )

    def word_log_probs(word):
        for size, by_language in counts.items():
            counters = list(by_language.values())
            unseen_prob = 0.1 / max(counter.total() for counter in counters)
            if known_terms := [
                term
                for term in extract_terms(word, size)
                if any(term in counter for counter in counters)
            ]:
                return np.log(
                    [
                        [
                            counter[term] / counter.total() or unseen_prob
                            for counter in counters
                        ]
                        for term in known_terms
                    ]
                ).mean(0)
        return np.zeros(len(languages))

    for text in texts:
        logits = sum(map(word_log_probs, text.split())) / math.sqrt(len(text.split()))
        yield languages[logits.argmax()], 1 / np.exp(logits - logits.max()).sum()


def test_scores_match_brute_force_for_any_broadcast_size(table, no_broadcast):
    rng = np.random.default_rng(3)

    def random_text(letters, n_words):
        return " ".join(
            "".join(rng.choice(list(letters), rng.integers(1, 7)))
            for _ in range(n_words)
        )

    training = [
        (random_text("aaabcde𐐨", 150), "x"),
        (random_text("abcdeef", 90), "y"),
        (random_text("bçç𐐨", 40), "z"),
    ]
    texts = [random_text("abcdefçq𐐨", 3) for _ in range(60)] + [
        f"{word} {word}" for word in training[1][0].split()
    ]
    model = LanguageModel.fit(table(training, LABELLED_SCHEMA))
    docs = table(list(enumerate(texts)), DOCS_SCHEMA)
    joined, hybrid, broadcast = (
        collect_sorted(model.predict(docs, entries)) for entries in (0, 150, 10**6)
    )
    assert joined == hybrid == broadcast
    expected = [
        (lang, pytest.approx(score, abs=1e-3))
        for lang, score in brute_force_classify(training, texts)
    ]
    assert [row[1:] for row in joined] == expected


def test_handles_single_very_long_word(table):
    model = LanguageModel.fit(
        table([("äb" * 300_000, "x"), ("cd", "y")], LABELLED_SCHEMA)
    )
    assert collect_sorted(
        model.predict(table([(1, "bä" * 200_000)], DOCS_SCHEMA)).drop("score")
    ) == [(1, "x")]


def test_backs_off_from_words_to_shorter_ngrams(table):
    training = [
        ("abab ababab abba baba " * 5, "x"),
        ("Ab, çdçd dçdç dd!", "y"),
        ("abab", None),
        (None, "z"),
    ]
    model = LanguageModel.fit(table(training, LABELLED_SCHEMA))
    texts = [
        "AB",
        "abababab",
        "qqdçdqq",
        "qçq",
        "42 …",
        "",
        None,
        "dd " * 100_000 + "baba " * 150_000,
    ]
    rows = collect_sorted(
        model.predict(
            table(
                [(n, text, 1) for n, text in enumerate(texts)],
                f"{DOCS_SCHEMA}, score int",
            )
        )
    )
    assert [lang for _, lang, _ in rows] == [
        "y",
        "x",
        "y",
        "y",
        "und",
        "und",
        "und",
        "x",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in rows
    )


def test_ties_break_alphabetically_and_duplicate_rows_are_preserved(table):
    model = LanguageModel.fit(table([("same", "b"), ("same", "a")], LABELLED_SCHEMA))
    assert (
        collect_sorted(model.predict(table([(None, "same")] * 2, DOCS_SCHEMA)))
        == [(None, "a", pytest.approx(0.5))] * 2
    )


def test_small_broadcast_limit_scores_all_documents(table):
    syllables = {"x": "ka lo mi ren tus".split(), "y": "ka mo li ner sut".split()}
    docs = table(
        [(n, prose(n, 30, syllables["xy"[n % 2]]), "xy"[n % 2]) for n in range(80)],
        f"{DOCS_SCHEMA}, lang string",
    )
    model = LanguageModel.fit(docs.filter("doc_id < 40"))
    assert len(collect_frequent_terms(model.words, 30)) <= 30 < model.words.count()
    assert all(
        row.lang_pred == "xy"[row.doc_id % 2]
        for row in model.predict(docs, broadcast_entries=60).collect()
    )


def test_single_character_words_and_empty_table(table):
    model = LanguageModel.fit(
        table([("好", "zh"), ("longer words", "en")], LABELLED_SCHEMA)
    )
    docs = table([(1, "好"), (2, "好好好"), (3, "wordsmith")], DOCS_SCHEMA)
    assert collect_sorted(model.predict(docs).drop("score")) == [
        (1, "zh"),
        (2, "zh"),
        (3, "en"),
    ]
    assert model.predict(table([], DOCS_SCHEMA)).collect() == []


def test_broadcast_terms_depend_on_relative_frequency_not_corpus_size(spark):
    for scale in (1, 1000):
        uses_expr = f"{scale}L * (100000000 div (id * id)) AS uses"
        terms_df = spark.range(1, 5000).selectExpr(
            "string(id) AS term", "array(1) AS gains", uses_expr
        )
        assert 1600 < len(collect_frequent_terms(terms_df, 10**6)) < 1750


def test_empty_training_set(table):
    model = LanguageModel.fit(table([], LABELLED_SCHEMA))
    assert collect_sorted(model.predict(table([(1, "word")], DOCS_SCHEMA))) == [
        (1, "und", 0.0)
    ]
    assert model.predict(table([], DOCS_SCHEMA)).collect() == []


def test_held_out_accuracy_on_sample_data(spark, data_root):
    docs = queries.read(spark, f"{data_root}/sf0.01", "documents")
    rows = (
        queries.languages(spark, f"{data_root}/sf0.01")
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) >= 0.97
    )
