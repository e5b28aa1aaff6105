import math
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tallypath.llm import queries
from tallypath.llm.mixing import SourceMix, letter_ratio, with_sampling_keys
from tallypath.runtime.lineage import materialize
from tests.llm import models
from tests.llm.models import DOCS_SCHEMA, prose
from tests.support import collect_sorted

SOURCED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = models.compute_source_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    for source, source_rows in by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 2
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_meets_targets_on_sample_data(spark, data_root):
    mixed_df = queries.source_mix(spark, f"{data_root}/sf0.01")
    assert_meets_targets(mixed_df.collect())
    assert (
        mixed_df.count()
        == queries.read(spark, f"{data_root}/sf0.01", "documents").count()
    )


def test_edge_case_rows_and_skewed_source(table, no_broadcast, many_partitions):
    docs = [
        (n, prose(n, 5 + n % 40), ["hot", "hot", "Z", "é", None, ""][n % 6])
        for n in range(180)
    ]
    docs += [
        (200, None, "empty"),
        (201, "", "Z"),
        (None, "a b", "tiny"),
        (202, "x", "hot"),
        (202, "x", "hot"),
    ]
    name_collision_df = table(
        [(*doc, 1, {"a": 1}) for doc in docs],
        f"{SOURCED_DOCS_SCHEMA}, size int, group map<string,int>",
    )
    keyed_df = with_sampling_keys(name_collision_df, letter_ratio())
    mix = queries.build_production_mix(keyed_df)
    rows = mix.with_copies(keyed_df).collect()
    assert len(rows) == len(docs) and all(row.group == {"a": 1} for row in rows)
    assert_meets_targets(rows)
    resampled_df = queries.build_production_mix(keyed_df.repartition(5)).repeated(
        keyed_df
    )
    assert Counter(collect_sorted(resampled_df.select("doc_id", "epoch"))) == Counter(
        (row.doc_id, epoch) for row in rows for epoch in range(row.copies)
    )


def test_higher_quality_documents_are_sampled_more_often(table):
    docs = table(
        [(n, "a b c", "s" if n < 3000 else "unweighted") for n in range(3001)],
        SOURCED_DOCS_SCHEMA,
    )
    keyed_df = materialize(
        with_sampling_keys(docs, F.expr("array(1, 4, NULL)[doc_id % 3]"))
    )
    sampled = (
        SourceMix(keyed_df, table([("s", 1.0)], WEIGHTS_SCHEMA), share=0.1)
        .repeated(keyed_df)
        .collect()
    )
    counts = Counter(row.doc_id % 3 for row in sampled)
    assert len(sampled) == 300 and counts[2] == 0 and 2.6 < counts[1] / counts[0] < 5


def test_selection_matches_reference_weighted_sample(table, many_partitions):
    docs = [
        (n, prose(n, 100_000 if n == 7 else 5 + n * 7 % 4000), "ab"[n % 2], 0.1 + n % 5)
        for n in range(120)
    ]
    sizes = {
        source: sum(len(doc[1].split()) for doc in docs if doc[2] == source)
        for source in "ab"
    }

    def sampling_key(doc):
        digest = 42
        for value in (bytes(4), doc[0].to_bytes(8, "little"), doc[1].encode()):
            digest = xxhash.xxh64_intdigest(value, digest)
        return -math.log(((digest >> 12) + 0.5) / 2**52) / doc[3]

    expected = {}
    for source, target in models.compute_source_targets(
        sizes, {"a": 2, "b": 1}, 0.5, 2
    ).items():
        epochs, remaining = divmod(target, sizes[source])
        for doc_id, text, *_ in sorted(
            (doc for doc in docs if doc[2] == source), key=sampling_key
        ):
            expected[doc_id], remaining = epochs + (
                len(text.split()) / 2 < remaining
            ), remaining - len(text.split())
    keyed_df = materialize(
        with_sampling_keys(
            table(docs, f"{SOURCED_DOCS_SCHEMA}, quality double"), F.col("quality")
        )
    )
    mix = SourceMix(
        keyed_df,
        table([("a", 2.0), ("b", 1.0)], WEIGHTS_SCHEMA),
        share=0.5,
        max_epochs=2,
    )
    assert (
        dict(mix.with_copies(keyed_df).select("doc_id", "copies").collect()) == expected
    )
    assert set(expected.values()) == {0, 1, 2}


def test_empty_table(table):
    keyed_df = with_sampling_keys(table([], SOURCED_DOCS_SCHEMA), letter_ratio())
    assert queries.build_production_mix(keyed_df).repeated(keyed_df).collect() == []
