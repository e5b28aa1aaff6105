from collections import Counter

import pytest

import corpus_pipeline
from tallypath.llm.queries import SCHEMAS
from tallypath.runtime.lineage import materialize
from tests.llm.models import junk, prose, split_words


def test_each_stage_produces_expected_output(spark, table):
    passage = prose(500, 60)
    texts = {n: prose(n, 120 + n) for n in range(30)} | {
        30 + n: junk(n, 90) for n in range(4)
    }
    texts |= {
        40: texts[1],
        41: f"{texts[2]} and more",
        42: None,
        43: "",
        None: prose(44, 70),
    }
    texts |= {50: f"{prose(50, 70)}\n{passage}", 51: f"{passage}\t{prose(51, 70)}"}
    rows = [
        (n, text, None, ["a", "b", None][len(text or "") % 3], len(text or ""))
        for n, text in texts.items()
    ]
    docs = table(
        [(*row, "x") for row in [*rows, rows[0]]],
        f"{SCHEMAS['documents']}, kept string",
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or docs.columns == corpus_pipeline.COLUMNS
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    filtered, deduplicated, trimmed, mixed, packed = results

    clean_ids = Counter([*range(30), 50, 51, None])
    assert Counter(row.doc_id for row in filtered) == clean_ids + Counter([0, 40, 41])
    assert Counter(row.doc_id for row in deduplicated) == clean_ids
    assert {row.doc_id: row.text for row in trimmed} == {
        n: texts[n] for n in clean_ids
    } | {51: f"\t{prose(51, 70)}"}
    assert all(row.n_chars == len(row.text) for row in trimmed)
    n_trimmed_words, n_mixed_words = (
        sum(len(split_words(row.text)) for row in result) for result in (trimmed, mixed)
    )
    assert (
        set(mixed) <= set(trimmed)
        and max(Counter(mixed).values()) == 2
        and abs(n_mixed_words - 1.5 * n_trimmed_words) < 225
    )
    assert Counter((row.doc_id, row.text) for row in packed) == Counter(
        (row.doc_id, row.text) for row in mixed
    )


def test_empty_table(spark, table, tmp_path):
    table([], SCHEMAS["documents"]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.filter_quality, [3, 3, 4, None]),
        (corpus_pipeline.deduplicate_documents, [1, 2, 3, 4, None]),
        (corpus_pipeline.deduplicate_passages, [1, 2, 3, 3, 4, None]),
        (corpus_pipeline.mix_sources, [1, 2, 3, 3, 4, None]),
        (corpus_pipeline.pack_sequences, [3, 3, *[4] * 8, None]),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_single_stage_handles_edge_case_rows(spark, table, stage, expected):
    texts = {
        1: None,
        2: "",
        3: prose(3, 80),
        4: prose(4, 60_000).replace(". ", ".\n"),
        None: prose(5, 80),
    }
    rows = [(n, texts[n], None, None, None, 1, 2, 3, 4, 5) for n in [*texts, 3]]
    docs = table(
        rows, f"{SCHEMAS['documents']}, key int, row int, spans int, size int, item int"
    )
    result_df = stage(spark, docs, "unused")
    actual_counts = Counter((row.doc_id, row.text) for row in result_df.collect())
    if stage is corpus_pipeline.pack_sequences:
        assert Counter(doc_id for doc_id, _ in actual_counts.elements()) == Counter(
            expected
        )
    else:
        base_counts = Counter((doc_id, texts[doc_id]) for doc_id in expected)
        assert result_df.columns == corpus_pipeline.COLUMNS
        assert (
            base_counts
            <= actual_counts
            <= (
                base_counts + base_counts
                if stage is corpus_pipeline.mix_sources
                else base_counts
            )
        )
