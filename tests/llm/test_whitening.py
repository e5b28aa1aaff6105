import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallypath.llm import queries, spectrum
from tallypath.llm.whitening import Whitening
from tests.support import collect_sorted

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_covariance(eigenvalues, seed):
    """Build a covariance matrix with the given eigenvalues. Seed 0 gives a diagonal matrix."""
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    )[0]
    matrix = (
        basis * eigenvalues @ basis.T if seed else np.diag(eigenvalues).astype(float)
    )
    return (matrix + matrix.T) / 2


def brute_force_whiten(vectors, num_components):
    """Return the deviations, whitened rows and explained variance ratios for equal-length vectors."""
    quantized = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    covariance = np.cov(distinct.T, bias=True)
    eigenvalues, axes = (
        part[..., ::-1][..., :num_components] for part in np.linalg.eigh(covariance)
    )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(num_components)])
    deviations = (
        (len(distinct) * quantized.astype(object) - distinct.sum(axis=0)) ** 2
    ).sum(axis=1)
    return (
        list(deviations),
        (quantized - distinct.mean(axis=0)) @ axes / np.sqrt(eigenvalues),
        eigenvalues / covariance.trace(),
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([0, 1e-7, 0.5, 1, 1 + 1e-14, 1 + 1e-12, 1 + 1e-9, 1.001, 2, 3]),
        min_size=1,
        max_size=12,
    ),
    st.integers(0, 5),
)
def test_spectrum_slicing_finds_repeated_clustered_and_small_eigenvalues_in_order(
    eigenvalues, seed
):
    matrix = make_covariance(eigenvalues, seed)
    values, vectors = spectrum.leading_eigenpairs(matrix, 8)
    assert values == pytest.approx(
        sorted(filter(None, eigenvalues), reverse=True)[:8], abs=1e-11
    )
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-12)
    assert vectors @ matrix == pytest.approx(values[:, None] * vectors, abs=1e-11)


def test_inertia_counts_eigenvalues_above_shift():
    count_above = spectrum.make_inertia_counter(
        make_covariance([0.1, 0.2, 0.2, 0.6, 0], seed=1)
    )
    assert [count_above(shift) for shift in (-0.1, 0.05, 0.15, 0.3, 0.7)] == [
        5,
        4,
        3,
        1,
        0,
    ]
    # The first pivot is zero here.
    assert spectrum.make_inertia_counter(np.array([[0.5, 0.25], [0.25, 0.5]]))(0.5) == 1


def test_isolated_eigenvalues_need_few_linear_solves(monkeypatch):
    solve_calls, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: solve_calls.append(1) or original_solve(*args)
    )
    spectrum.leading_eigenpairs(make_covariance(np.linspace(1, 2, 64), seed=2), 10)
    assert len(solve_calls) <= 60


def test_drops_invalid_pads_short_and_deduplicates_vectors(table, many_partitions):
    vectors = (
        np.random.default_rng(0).standard_normal((300, 6)) * np.arange(1, 7) + 1e6
    ).tolist()
    edge_case_rows = [(301, vectors[1][:5]), (302, [-0.0] * 6), (303, [])]
    valid_rows = [
        *enumerate(vectors),
        *[(300, vectors[0])] * 150,
        *edge_case_rows,
        (None, vectors[2]),
    ]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan] * 6,
        [math.inf] * 6,
        [1.0] * 100_000,
    ]
    df = table(
        [(*row, "x") for row in [*valid_rows, *enumerate(invalid_vectors, 400)]],
        f"{EMBEDDINGS_SCHEMA}, vector string",
    )
    model = Whitening.fit(df, components=2)
    actual = model.transform(df).sort(F.asc_nulls_last("vec_id")).collect()
    _, whitened, explained = brute_force_whiten(
        [vector + [0] * (6 - len(vector)) for _, vector in valid_rows], 2
    )
    assert [row.vec_id for row in actual] == [vec_id for vec_id, _ in valid_rows]
    assert np.array([row.whitened for row in actual]) == pytest.approx(
        whitened, abs=1e-7
    )
    assert (
        model.centre.n == 302
        and model.explained == pytest.approx(explained)
        and model.identity_error < 1e-9
    )


def test_deviation_is_exact_or_null_on_overflow(table):
    train_rows = [(n, [2.0**40 + n / 256]) for n in range(3)]
    model = Whitening.fit(table(train_rows, EMBEDDINGS_SCHEMA), components=4)
    max_offset = math.isqrt(2**63 - 1) // 3 + 1
    test_rows = [
        *train_rows,
        (3, [2.0**40 + max_offset / 256]),
        (4, [2.0**40 + (max_offset + 1) / 256]),
        (5, [-1e300]),
    ]
    deviations = [
        row[1]
        for row in collect_sorted(model.transform(table(test_rows, EMBEDDINGS_SCHEMA)))
    ]
    assert deviations == [9, 0, 9, (3 * max_offset - 3) ** 2, None, None]
    assert model.variances == pytest.approx([2 / 3])


def test_equal_variance_components_are_orthogonal(table):
    cube_corners = [(n, [float(n >> axis & 1) for axis in range(3)]) for n in range(8)]
    model = Whitening.fit(table(cube_corners, EMBEDDINGS_SCHEMA), components=4)
    assert (
        model.explained == pytest.approx([1 / 3] * 3) and model.identity_error < 1e-12
    )


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [0.5, 2.0]), (2, [0.501, 2.0])]])
def test_zero_variance_yields_no_components(table, rows):
    model = Whitening.fit(table(rows, EMBEDDINGS_SCHEMA), components=4)
    assert collect_sorted(model.transform(table(rows, EMBEDDINGS_SCHEMA))) == [
        (vec_id, 0, []) for vec_id, _ in rows
    ]


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    ids, vectors = zip(
        *collect_sorted(queries.read(spark, f"{data_root}/sf0.1", "embeddings"))
    )
    deviations, whitened, explained = brute_force_whiten(vectors, 4)
    result_df = queries.whitened_embeddings(spark, f"{data_root}/sf0.1")
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    actual = result_df.sort("vec_id", "component").toPandas()
    assert list(actual.vec_id[::4]) == list(ids) and list(actual.component) == [
        1,
        2,
        3,
        4,
    ] * len(ids)
    assert list(actual.deviation[::4]) == deviations and set(actual.n) == {len(ids)}
    assert actual.whitened.to_numpy() == pytest.approx(whitened.ravel(), abs=1e-9)
    assert list(actual.explained[:4]) == pytest.approx(explained, rel=1e-12)
    assert actual.identity_error.nunique() == 1 and actual.identity_error[0] < 1e-12
