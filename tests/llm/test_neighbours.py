import math

import numpy as np
import pytest

from tallypath.llm import neighbours, queries
from tallypath.llm.cells import Cells, compute_extents, fit_centres, nearest_centres
from tallypath.llm.neighbours import CodeIndex, Quantizer
from tests.support import collect_sorted

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        scored = sorted(
            (-float(np.dot(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
        )
        candidates = [
            (vec_id, -score) for score, vec_id in scored if vec_id != query_id
        ]
        yield from (
            (query_id, rank, *hit) for rank, hit in enumerate(candidates[:k], 1)
        )


def test_estimates_are_unbiased_with_calibrated_errors():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((4000, 50)) * rng.uniform(0.1, 5, (4000, 1)) + 3
    quantizer = Quantizer.random(vectors.mean(axis=0), 128, seed=2)
    estimates, errors = quantizer.estimate(quantizer.encode(vectors), vectors[0])
    z_scores = (estimates - vectors @ vectors[0]) / errors
    assert (
        abs(z_scores.mean()) < 0.1
        and 0.5 < z_scores.std() < 1.05
        and (abs(z_scores) > 3).mean() < 0.005
    )


def test_recall_and_exact_scores_on_sample_data(spark, data_root):
    vectors = dict(queries.read(spark, f"{data_root}/sf0.1", "embeddings").collect())
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_knn(
            vectors, range(0, len(vectors), 20), 20
        )
    }
    actual = queries.nearest_neighbours(spark, f"{data_root}/sf0.1").collect()
    assert len(actual) == len(expected)
    assert sum((row.query_id, row.vec_id) in expected for row in actual) >= 0.99 * len(
        expected
    )
    for row in actual:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), abs=1e-12
        )


def test_multiple_blocks_unequal_norms_and_duplicate_vectors(table):
    rng = np.random.default_rng(3)
    matrix = rng.integers(-9, 10, (600, 12)) * rng.integers(1, 4, (600, 1)).astype(
        float
    )
    matrix[::3] = matrix[0]
    vectors_df = table(enumerate(matrix.tolist()), VECTORS_SCHEMA)
    result_df = CodeIndex.build(vectors_df).search(
        vectors_df.filter("vec_id < 30"), k=3, confidence=5, block_values=12 * 100
    )
    assert collect_sorted(result_df) == list(
        brute_force_knn(dict(enumerate(matrix)), range(30), 3)
    )


def test_ignores_invalid_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 4),
    ]
    vectors_df = table(
        [(*row, 7, "x") for row in rows], f"{VECTORS_SCHEMA}, block int, score string"
    )
    index = CodeIndex.build(vectors_df)
    assert collect_sorted(
        index.search(vectors_df.filter("vec_id NOT IN (2, 3)"), k=20)
    ) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]


def test_empty_table(table):
    assert (
        CodeIndex.build(table([], VECTORS_SCHEMA))
        .search(table([(1, [1.0])], VECTORS_SCHEMA), k=5)
        .collect()
        == []
    )


def test_ignores_oversized_vector(table):
    vectors_df = table(
        [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (3, [9.0] * 200_000)], VECTORS_SCHEMA
    )
    assert collect_sorted(CodeIndex.build(vectors_df).search(vectors_df, k=5)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]


@pytest.mark.parametrize("width", [1, 2, 30])
def test_scores_never_exceed_cell_upper_bound(width):
    rng = np.random.default_rng(width)
    vectors, query_vectors = (
        rng.standard_normal((size, width)) * rng.lognormal(size=(size, 1))
        for size in (900, 200)
    )
    centres = fit_centres(vectors[:300], 12, seed=0)
    cell_ids = nearest_centres(vectors, centres)
    max_extents = np.zeros((len(centres), 3))
    np.maximum.at(
        max_extents,
        cell_ids,
        np.column_stack(compute_extents(vectors, centres[cell_ids])),
    )
    assert (
        query_vectors @ vectors.T
        <= Cells(centres, *max_extents.T).ceilings(query_vectors)[:, cell_ids]
    ).all()


def test_exact_search_matches_brute_force_with_small_sample(table, no_broadcast):
    matrix = np.random.default_rng(4).integers(1, 5, (400, 6)) * np.array(
        [1.0, -1.0] * 3
    )
    vectors_df = table(enumerate(matrix.tolist()), VECTORS_SCHEMA)
    index = CodeIndex.build(vectors_df, min_bits=64, sample_values=6 * 200)
    result_df = index.search(
        vectors_df.filter("vec_id % 5 = 0"),
        k=7,
        confidence=math.inf,
        block_values=6 * 30,
    )
    assert collect_sorted(result_df) == list(
        brute_force_knn(dict(enumerate(matrix)), range(0, 400, 5), 7)
    )


def test_search_prunes_distant_cells_and_scans_only_quantized_codes(table, monkeypatch):
    rng = np.random.default_rng(5)
    tiled_calls = []
    original_tiled = neighbours._tiled
    matrix = np.rint(rng.standard_normal((16, 24)) * 50)[
        np.arange(4096) % 16
    ] + rng.integers(-5, 6, (4096, 24))
    vectors_df = table(enumerate(matrix.tolist()), VECTORS_SCHEMA)

    def record_tiled_call(df, key, *args):
        tiled_calls.append((key, df.columns, df.count()))
        return original_tiled(df, key, *args)

    monkeypatch.setattr(neighbours, "_tiled", record_tiled_call)
    index = CodeIndex.build(vectors_df)
    result_df = index.search(vectors_df.filter("vec_id < 64"), k=5, confidence=5)
    assert collect_sorted(result_df) == list(
        brute_force_knn(dict(enumerate(matrix)), range(64), 5)
    )
    assert (
        sum(n_rows for key, _, n_rows in tiled_calls if key == "query_id")
        <= 64 * len(index.cells.centres) / 4
    )
    assert not any("vector" in columns for _, columns, _ in tiled_calls)


def test_identical_vectors_and_empty_query_set(table):
    vectors_df = table([(vec_id, [1.0, 2.0]) for vec_id in range(300)], VECTORS_SCHEMA)
    index = CodeIndex.build(vectors_df)
    result_df = index.search(vectors_df.filter("vec_id IN (1, 299)"), k=2)
    assert collect_sorted(result_df) == [
        (1, 1, 0, 5.0),
        (1, 2, 2, 5.0),
        (299, 1, 0, 5.0),
        (299, 2, 1, 5.0),
    ]
    assert index.search(table([], VECTORS_SCHEMA), k=2).collect() == []
