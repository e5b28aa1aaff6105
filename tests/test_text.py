"""Tests for indexing and search on small texts. All texts, including the malformed index lines, are synthetic."""

import random
from collections import Counter
from datetime import UTC, datetime
from itertools import pairwise

import numpy as np
import pytest

from tallypath.jobs.text import StoredIndex, index_folder, load_corpus, merge_archive
from tallypath.operators.text import (
    clusters,
    index,
    keyword_reports,
    positions,
    profiles,
    search,
    vocabulary,
)
from tallypath.operators.text.index import Keywords
from tallypath.plans import text as queries
from tallypath.sources.corpus_files import read_corpus
from tests.support import collect_sorted, settings, write_files

FILES = {
    "a.txt": "TCP UDP TCP\n  TCP\ttcp TCP,\n",
    "b.txt": "UDP\r\nTCP TCP/IP\r\n",
    "one/c d.txt": "UDP\r",
    "one/t+w%20o/c d.txt": "\n\x0b\nUDP",
    "e+f%.txt": "LAN\n",
    "empty.txt": "",
    "_h.txt": "TCP\n",
    "_h=1.txt": "TCP\n",
    ".h.txt": "TCP\n",
}


@pytest.fixture
def corpus(table):
    """Return a factory that builds a `corpus_lines` DataFrame from `{doc: [text, ...]}`, with widely spaced line IDs."""
    return lambda docs: table(
        [
            (doc, "f", n * 5000, text)
            for doc, texts in docs.items()
            for n, text in enumerate(texts)
        ],
        "corpus_lines",
    )


@pytest.fixture(params=["short list", "long list"])
def any_list_length(request, monkeypatch):
    if request.param == "long list":
        monkeypatch.setattr(index, "MAX_INLINE_KEYWORDS", 0)
        request.getfixturevalue("no_broadcast")


@pytest.mark.parametrize("assembled_bytes", [0, 10**6], ids=["streamed", "assembled"])
def test_index_folder_writes_sorted_inverted_index(
    spark, tmp_path, monkeypatch, assembled_bytes
):
    monkeypatch.setattr("tallypath.jobs.text.MAX_ASSEMBLED_BYTES", assembled_bytes)
    input_dir = write_files(tmp_path / "in put", FILES)
    output_dir = tmp_path / "index"
    index_df = index_folder(
        spark, input_dir, str(output_dir), ["TCP", "UDP", "LAN", "PPP", "TCP"]
    )
    assert collect_sorted(index_df) == [
        ("LAN", "e+f%.txt 1"),
        ("TCP", "b.txt 1 a.txt 3"),
        ("UDP", "a.txt 1 b.txt 1 c d.txt 2"),
    ]
    for part_file in output_dir.glob("part-*"):
        assert part_file.read_text().splitlines() == sorted(
            part_file.read_text().splitlines()
        )
    with pytest.raises(FileExistsError):
        index_folder(spark, input_dir, str(output_dir), ["TCP"])
    with pytest.raises(ValueError, match="at least one keyword"):
        index_folder(spark, input_dir, str(tmp_path / "other"), [])


def test_long_posting_list_is_split_across_lines(spark, tmp_path):
    index_df = index_folder(
        spark, write_files(tmp_path / "in", FILES), str(tmp_path / "out"), ["UDP"], 2
    )
    assert collect_sorted(index_df) == [
        ("UDP", "a.txt 1 b.txt 1"),
        ("UDP", "c d.txt 2"),
    ]


def test_load_corpus_reports_per_file_statistics(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {**FILES, "me\u0301mö.txt": " \n\t𝐀 b\n", "blank.txt": "\n"}
    )
    assert collect_sorted(load_corpus(spark, input_dir, str(tmp_path / "lines"))) == [
        ("", "a.txt", 2, 0, 6, 14, "TCP UDP TCP"),
        ("", "b.txt", 2, 0, 3, 10, "UDP"),
        ("", "blank.txt", 1, 1, 0, 0, None),
        ("", "e+f%.txt", 1, 0, 1, 3, "LAN"),
        ("", "empty.txt", 0, 0, 0, 0, None),
        ("", "me\u0301mö.txt", 2, 1, 1, 4, "\t𝐀 b"),
        ("one", "c d.txt", 1, 0, 1, 3, "UDP"),
        ("one/t+w%20o", "c d.txt", 3, 2, 1, 3, "UDP"),
    ]


def test_load_corpus_reports_empty_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a.txt": "x", "o+n e/%41.txt": "", "_skipped": "", ".hidden": ""},
    )
    assert collect_sorted(load_corpus(spark, input_dir, str(tmp_path / "lines"))) == [
        ("", "a.txt", 1, 0, 1, 1, "x"),
        ("o+n e", "%41.txt", 0, 0, 0, 0, None),
    ]


def test_line_numbers_do_not_depend_on_input_splits(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            name: "".join(f"{n}\r\n" for n in range(900))
            for name in ("x.txt", "y/x.txt")
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = collect_sorted(read_corpus(spark, input_dir))
    assert lines == [
        ("x.txt", subdir, n, str(n)) for subdir in ("", "y") for n in range(900)
    ]


def test_merge_archive_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    malformed_lines = [
        "",
        "K",
        "K\t",
        "K\ta",
        "K\ta 1 ",
        "K\ta  1",
        "K\ta -1",
        "K\ta 1234567890",
        "K\ta b 1",
        "\ta 1",
        "K\ta ١",
    ]
    long_line = "L\t" + " ".join(f"d{n:05} 1" for n in range(20_000))
    run_files = {
        "r1/p": "K\ta 1 b 2 a 3\nK\ta 1 b 2 a 3\n",
        "r2/p": "\n".join(["K\tb 001 c 0", long_line, *malformed_lines]),
    }
    output_dir = tmp_path / "out"
    merged = collect_sorted(
        merge_archive(
            spark,
            write_files(tmp_path / "runs", run_files),
            f"{output_dir}/run",
            f"{tmp_path}/bad",
        )
    )
    assert merged == [("K", 3, 7, "c 0 b 3 a 4"), ("L", 20_000, 20_000, long_line[2:])]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/bad")) == sorted(
        ("r2", line) for line in malformed_lines
    )
    assert (
        collect_sorted(
            merge_archive(
                spark, str(output_dir), f"{tmp_path}/again", f"{tmp_path}/bad again"
            )
        )
        == merged
    )


def test_stored_index_ignores_duplicate_and_stale_revisions(
    spark, table, corpus, tmp_path
):
    def make_revisions(*rows):
        timestamped_rows = [
            (revision_id, doc, "f", deleted, body, datetime(2025, 3, day, tzinfo=UTC))
            for revision_id, doc, deleted, body, day in rows
        ]
        return table(timestamped_rows, "doc_revisions")

    stored_index = StoredIndex(spark, str(tmp_path), Keywords.of(spark, ["A", "B"]))
    stored_index.load(corpus({"kept": ["A"], "changed": ["A A B"], "gone": ["B"]}))
    first_batch_df = make_revisions(
        (1, "changed", False, "A", 5),
        (2, "gone", True, "A", 5),
        (3, "new", False, "B\r\nB", 5),
    )
    expected = [
        ("A", "changed", 2, 1),
        ("A", "kept", 1, 1),
        ("B", "changed", 1, 0),
        ("B", "gone", 1, 0),
    ]
    for batch_df in (
        first_batch_df,
        first_batch_df,
        make_revisions((9, "gone", False, "A B", 4)),
    ):
        stored_index.apply(batch_df)
        assert collect_sorted(stored_index.changes_since(0)) == [
            *expected,
            ("B", "new", 0, 2),
        ]


def test_keyword_reports_handle_unicode_and_punctuation(spark, corpus, any_list_length):
    lines_df = corpus(
        {"x": ["«ÉTÉ» (ÉTÉ), été été", None, "a b a.b 𝐁C 𝐁 BC𝐁"], "y": ["ΟΔΟΣ ... b"]}
    )
    keywords = Keywords.of(spark, ["été", "été", "οδος", "...", "", None, "𝐁C", "a"])
    assert collect_sorted(
        keyword_reports.build_normalized_index(lines_df, keywords)
    ) == [
        ("été", "x", 3, 2),
        ("οδος", "y", 1, 0),
        ("𝐁c", "x", 1, 1),
    ]
    statistics = {
        row[0]: row[1:]
        for row in collect_sorted(
            keyword_reports.keyword_statistics(lines_df, keywords)
        )
    }
    assert (len(statistics), statistics["été"], statistics[""]) == (
        6,
        (2, 1, 1, 2),
        (0, 0, 0, 0),
    )
    assert collect_sorted(keyword_reports.find_fuzzy_matches(lines_df, keywords)) == [
        ("a", "b", 1, 1),
        ("a", "𝐁", 1, 1),
        ("𝐁C", "𝐁", 1, 1),
    ]


def test_searches_find_multiline_and_overlapping_matches(
    table, corpus, any_list_length
):
    lines_df = corpus({"x": ["c q a", "", None, "a", "a b q c"], "y": ["b q a q b"]})
    search_rows = [
        (1, "a a", None),
        (2, "b  a", "c"),
        (3, "c b a", ""),
        (4, " ", "a"),
        (5, "a", "a"),
        (6, "a zz", None),
    ]
    searches_df = table(search_rows, "saved_searches")
    assert collect_sorted(search.boolean_search(lines_df, searches_df)) == [
        (1, "x", 3),
        (1, "y", 1),
        (2, "y", 3),
        (3, "x", 6),
    ]
    assert collect_sorted(
        search.phrase_search(lines_df, searches_df).drop("folder")
    ) == [
        (1, "x", 2, 0),
        (5, "x", 3, 0),
        (5, "y", 1, 0),
    ]
    assert collect_sorted(
        search.proximity_search(lines_df, searches_df).drop("folder")
    ) == [
        (2, "x", 2, 4),
        (2, "y", 3, 0),
        (3, "x", 4, 4),
    ]


def test_merge_sections_preserves_position_order(corpus, many_partitions):
    sections_df = positions.build_positional_sections(
        corpus({"x": ["a b", None] * 9, "y": ["a a"], "z": [" "]})
    )
    assert sections_df.select("section_start").distinct().count() == 9
    merged_df = positions.merge_sections(sections_df)
    assert collect_sorted(merged_df.drop("folder")) == [
        ("a", "x", list(range(0, 18, 2))),
        ("a", "y", [0, 1]),
        ("b", "x", list(range(1, 18, 2))),
    ]


@pytest.fixture(scope="module")
def zipf_lines():
    """Return Zipf-distributed lines with more distinct tokens and phrases than any of the sketches can hold."""
    tokens = np.random.default_rng(3).zipf(1.15, (12_000, 20))
    lines = [
        (f"d{n % 40}", ("a/b", "a", "c/d/e")[n % 3], n, " ".join(map(str, row)))
        for n, row in enumerate(tokens)
    ]
    return [
        *lines,
        ("d0", "blank", 0, " "),
        ("d0", "blank", 1, None),
        ("d0", "tiny", 0, "x"),
    ]


def test_vocabulary_estimates_are_within_five_percent(table, zipf_lines):
    estimates = {
        area: metrics
        for area, *metrics in vocabulary.estimate_vocabulary_size(
            table(zipf_lines, "corpus_lines")
        ).collect()
    }
    assert set(estimates) == {"a", "c", "tiny", "/"}
    for area, (n_tokens, n_words, n_postings) in estimates.items():
        area_lines = [
            line for line in zipf_lines if area in ("/", line[1].split("/")[0])
        ]
        occurrences = [
            (token, doc)
            for doc, _, _, text in area_lines
            for token in (text or "").split()
        ]
        assert n_tokens == len(occurrences)
        assert (n_words, n_postings) == pytest.approx(
            (len(dict(occurrences)), len(set(occurrences))), rel=0.05
        )


def test_frequent_phrase_counts_are_within_error_bound(table, zipf_lines):
    exact_counts = Counter(
        " ".join(bigram)
        for line in zipf_lines
        for bigram in pairwise((line[3] or "").split())
    )
    total = sum(exact_counts.values())
    assert len(exact_counts) > 2 * vocabulary.MAX_TRACKED_PHRASES
    frequent_phrases = vocabulary.find_frequent_phrases(
        table(zipf_lines, "corpus_lines")
    ).collect()
    assert {row.phrase for row in frequent_phrases} >= {
        phrase for phrase, n in exact_counts.items() if n >= total / 5000
    }
    for phrase, estimated_count, reported_total in frequent_phrases:
        assert reported_total == total
        assert (
            abs(estimated_count - exact_counts[phrase])
            <= total / 10_000
            <= exact_counts[phrase]
        )


def test_suggest_keywords_finds_tokens_with_shared_contexts(spark, corpus):
    rng = random.Random(4)
    templates = {
        "over {} port": ["TCP", "UDP", "SCTP"],
        "ripe {} juice": ["apple", "pear"],
        "drive {} home": ["car"],
    }
    texts = [
        template.format(rng.choice(words)) + f" x{n}"
        for template, words in templates.items()
        for n in range(40)
    ]
    keywords = Keywords.of(spark, ["TCP", "apple", "absent"])
    suggestions_df = vocabulary.suggest_keywords(
        corpus({"d": [*texts, None]}), keywords
    )
    assert collect_sorted(suggestions_df.select("keyword", "token")) == [
        ("TCP", "SCTP"),
        ("TCP", "UDP"),
        ("apple", "pear"),
    ]


@pytest.fixture(params=["built", "given"])
def profiled(request, spark, corpus, data_root):
    """Return the corpus lines, the keywords and each document's L2-normalized keyword count vector."""
    if request.param == "given":
        lines_df = queries.corpus(spark, f"{data_root}/sf0.01")
        keywords = queries.keywords(spark, f"{data_root}/sf0.01")
    else:
        rng = random.Random(5)
        docs = {
            f"d{n}": [" ".join(f"k{n % 11 * 3 + rng.randrange(6)}" for _ in range(9))]
            for n in range(300)
        }
        docs |= {f"copy{n}": ["k1 k2"] * (1 + n % 3) for n in range(150)} | {
            "alone": ["k99"],
            "none": ["x", None],
        }
        lines_df = corpus(docs)
        keywords = Keywords.of(spark, [f"k{n}" for n in range(100)])
    counts = (
        index.keyword_counts(lines_df, keywords)
        .toPandas()
        .pivot(index="doc", columns="keyword", values="n")
        .fillna(0)
    )
    return lines_df, keywords, counts.div(np.linalg.norm(counts, axis=1), axis=0)


def test_similar_documents_approximate_exact_nearest_neighbours(profiled):
    lines_df, keywords, unit_vectors = profiled
    cosines = unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors))
    neighbours = collect_sorted(
        profiles.find_similar_documents(
            profiles.build_keyword_profiles(lines_df, keywords), block_size=32
        )
    )
    assert len({row[:2] for row in neighbours}) == len(neighbours)
    assert max(Counter(doc for doc, _, _ in neighbours).values()) == 5
    assert all(
        0 < similarity == pytest.approx(cosines.at[doc, other_doc])
        for doc, other_doc, similarity in neighbours
    )
    assert (
        sum(row[2] for row in neighbours)
        >= 0.95 * np.sort(cosines, axis=1)[:, -5:].sum()
    )


def test_clustering_converges_and_is_deterministic(profiled):
    lines_df, keywords, unit_vectors = profiled
    assignments = (
        clusters.cluster_documents(lines_df, keywords)
        .toPandas()
        .set_index("doc")
        .sort_index()
    )
    assert list(assignments.index) == list(unit_vectors.index)
    assert set(assignments.cluster) == set(range(8))
    assert (
        assignments.cluster.groupby(
            [str(row) for row in unit_vectors.round(9).values.tolist()]
        )
        .nunique()
        .max()
        == 1
    )
    centroid_distances = np.linalg.norm(
        unit_vectors.values[:, None]
        - unit_vectors.groupby(assignments.cluster).mean().values,
        axis=2,
    )
    assert assignments.distance.values == pytest.approx(
        centroid_distances[range(len(assignments)), assignments.cluster], abs=1e-6
    )
    assert (centroid_distances.argmin(axis=1) == assignments.cluster).mean() >= 0.95
    repartitioned_assignments = (
        clusters.cluster_documents(lines_df.repartition(5), keywords)
        .toPandas()
        .set_index("doc")
        .sort_index()
    )
    assert repartitioned_assignments.equals(assignments)


def test_empty_cluster_is_reseeded(spark, corpus, monkeypatch):
    monkeypatch.setattr(clusters, "_seeds", lambda *_: np.array([[1.0, 0, 0]] * 3))
    lines_df = corpus({"x": ["A"], "y": ["B"], "z": ["C"], "copy": ["C C"]})
    assignments_df = clusters.cluster_documents(
        lines_df, Keywords.of(spark, ["A", "B", "C"]), k=3
    )
    assert sorted(
        Counter(row.cluster for row in assignments_df.collect()).values()
    ) == [1, 1, 2]


def test_cooccurrence_above_matrix_product_keyword_limit(spark, corpus, monkeypatch):
    monkeypatch.setattr(profiles, "MAX_PRODUCT_KEYWORDS", 2)
    lines_df = corpus(
        {"v": ["A B A"], "w": ["B", "A"], "x": ["B C D"], "y": ["D"], "z": [None]}
    )
    assert collect_sorted(
        profiles.compute_cooccurrence(lines_df, Keywords.of(spark, list("ABCD")))
    ) == [
        ("A", "B", 2, 2 * 5 / 6),
        ("B", "C", 1, 5 / 3),
        ("B", "D", 1, 5 / 6),
        ("C", "D", 1, 5 / 2),
    ]


def test_keywords_with_special_characters_match_literally(spark, corpus):
    words = ["it's", "a\\b", "${x}", "a.*", "100%", '"']
    counts_df = index.keyword_counts(
        corpus({"x": [" ".join(words), "ab a.b 1000"]}), Keywords.of(spark, words)
    )
    assert collect_sorted(counts_df) == sorted((word, "x", 1) for word in words)


def test_clustering_with_fewer_profiles_than_clusters(spark, corpus):
    lines_df = corpus({"x": ["A B"], "y": ["A B A B"], "z": ["A"]})
    x, y, z = collect_sorted(
        clusters.cluster_documents(lines_df, Keywords.of(spark, ["A", "B"]))
    )
    assert x[2] == y[2] != z[2]
    assert [x[3], y[3], z[3]] == pytest.approx([0, 0, 0], abs=1e-6)


def test_similar_documents_stay_accurate_with_many_blocks(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    passages_df = queries.corpus(spark, data_dir).selectExpr(
        "concat(folder, doc, line_id div 4) AS doc", "text"
    )
    profiles_df = profiles.build_keyword_profiles(
        passages_df, queries.keywords(spark, data_dir)
    )
    (record_batch,) = profiles_df.toArrow().sort_by("doc").combine_chunks().to_batches()
    assert len(record_batch) > 50 * 512
    matrix, _ = profiles._build_count_matrix(record_batch)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    exact_similarity_sum = np.sort(matrix[::100] @ matrix.T, axis=1)[:, -6:-1].sum()
    similarity_by_doc = dict(
        profiles.find_similar_documents(profiles_df)
        .groupBy("doc")
        .sum("similarity")
        .collect()
    )
    assert (
        sum(
            similarity_by_doc.get(doc, 0)
            for doc in record_batch["doc"].to_pylist()[::100]
        )
        >= 0.95 * exact_similarity_sum
    )


def test_synonym_detection_has_high_precision_and_recall(spark, table):
    rng = random.Random(7)
    synonyms = {f"K{n}": [f"name{n}x{i}" for i in range(n % 4)] for n in range(80)}
    contexts = {
        keyword: [rng.sample(range(60), 5) for _ in "<>"] for keyword in synonyms
    }

    def make_ticket_line():
        keyword = rng.choice(list(synonyms))
        before, after = (
            rng.choice(context_ids) if rng.random() < 0.9 else rng.randrange(60)
            for context_ids in contexts[keyword]
        )
        variant = rng.choice([str.upper, str.lower, "({}),".format])(
            rng.choice([keyword, *synonyms[keyword]])
        )
        return f"left{before} {variant} right{after} #{rng.random()}"

    lines_df = table(
        [(make_ticket_line(),) for _ in range(16_000)]
        + [("left1 K0 right1",)] * 900
        + [(None,)],
        "text string",
    )
    actual = set(
        collect_sorted(
            vocabulary.find_keyword_synonyms(
                lines_df, Keywords.of(spark, synonyms)
            ).select("keyword", "token")
        )
    )
    expected = {
        (keyword, synonym)
        for keyword, keyword_synonyms in synonyms.items()
        for synonym in keyword_synonyms
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))
    assert all(synonyms[keyword] for keyword, _ in actual)
