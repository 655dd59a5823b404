"""Tests for embedding whitening and the exact eigendecomposition behind it."""

import math
from fractions import Fraction

import numpy as np
import pytest

from genestrata.llm import exact_eigen, queries
from genestrata.llm.whitening import Whitening
from tests.llm.corpora import create_corpus_df, sort_rows, read_table_rows
from tests.support import collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def _characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    primes = exact_eigen.select_primes(matrix)
    residues = [
        exact_eigen.characteristic_polynomial_mod(matrix, prime) for prime in primes
    ]
    return exact_eigen.chinese_remainder(residues, primes)


def _faddeev_leverrier_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm."""
    coefficients, product = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        product = matrix @ (
            product + coefficients[-1] * np.eye(len(matrix), dtype=object)
        )
        coefficients.append(-product.trace() // step)
    return coefficients


def _matrix_with_eigenvalues(eigenvalues: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense 4x4 integer matrix and its unit eigenvectors.

    The eigenvalues of the matrix are 4 times the given ``eigenvalues``.
    """
    hadamard = np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]])
    return (
        hadamard.astype(object) @ np.diag(np.array(eigenvalues, object)) @ hadamard,
        hadamard / 2,
    )


def _quantize_vectors(rows: list[tuple]) -> list[tuple[int, ...]]:
    return [tuple(math.floor(256 * x) for x in vector) for _, vector in rows]


def _scaled_squared_deviation(point: tuple, fit_points: set[tuple]) -> int:
    return sum(
        (len(fit_points) * x - sum(axis)) ** 2
        for x, axis in zip(point, zip(*fit_points))
    )


def _whiten_with_dense_solver(
    points: list[tuple], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened ``points`` and explained variance ratios for the top ``k`` components.

    Each axis is oriented so that its largest-magnitude entry is positive.
    """
    fit_points = np.array(sorted(set(points)), float)
    eigenvalues, axes = np.linalg.eigh(np.cov(fit_points.T, bias=True))
    variances = eigenvalues[::-1][:k]
    axes = axes[:, ::-1][:, :k]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(k)])
    return (np.array(points) - fit_points.mean(axis=0)) @ axes / np.sqrt(
        variances
    ), variances / eigenvalues.sum()


@pytest.mark.parametrize("size", [1, 2, 3, 12])
def test_characteristic_polynomial_is_exact(size):
    rng = np.random.default_rng(size)
    for density in (1, 0.2):
        factor = rng.integers(-(2**40), 2**40, (size, size))
        factor = (factor * (rng.uniform(size=factor.shape) < density)).astype(object)
        matrix = factor @ factor.T
        assert _characteristic_polynomial(matrix) == _faddeev_leverrier_polynomial(
            matrix
        )


def test_eigenvalues_closer_than_double_precision_get_distinct_eigenvectors():
    eigenvalues = [10**25 + 1, 10**25, 1, 0]
    matrix, eigenvectors = _matrix_with_eigenvalues(eigenvalues)
    polynomial = _characteristic_polynomial(matrix)
    assert exact_eigen.count_roots_above(polynomial, Fraction(0)) == 3
    for rank in range(3):
        eigenvalue, eigenvector = exact_eigen.compute_eigenpair(
            matrix, polynomial, rank
        )
        assert eigenvalue == float(4 * eigenvalues[rank])
        assert abs(eigenvector @ eigenvectors[rank]) == pytest.approx(1, abs=1e-15)
    with pytest.raises(ValueError, match="only 3 positive"):
        exact_eigen.isolate_root(polynomial, 3)


@pytest.mark.parametrize("values", [[7, 7, 7, 2], [2**200 + 1, 2**200, 2**200 - 1, 2]])
def test_equal_and_nearly_equal_eigenvalues_get_orthogonal_eigenvectors(values):
    matrix, eigenvectors = _matrix_with_eigenvalues(values)
    polynomial = _characteristic_polynomial(matrix)
    actual = np.array(
        [
            exact_eigen.compute_eigenpair(matrix, polynomial, rank)[1]
            for rank in range(4)
        ]
    )
    assert np.allclose(actual @ actual.T, np.eye(4), rtol=0, atol=1e-15)
    assert abs(actual[3] @ eigenvectors[3]) == pytest.approx(1, abs=1e-15)


def test_fit_drops_invalid_rows_and_deduplicates_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(90, 5)) * [5, 4, 3, 2, 1]
    vectors[::3] = vectors[0]
    rows = sort_rows([*enumerate(vectors.tolist()), (7, [9.0] * 5), (None, [-1.0] * 5)])
    invalid_rows = enumerate(
        [None, [1.0, None] * 2, [math.nan] * 5, [math.inf] * 5], 100
    )
    df = create_corpus_df(
        spark, [*rows, *invalid_rows, (-2, []), (-1, [1.0] * 20_000)], SCHEMA
    )
    model = Whitening.fit(df, components=3)
    points = _quantize_vectors(rows)
    whitened, explained = _whiten_with_dense_solver(points, 3)
    assert model.count == 63 and model.identity_error < 1e-11
    assert model.explained == pytest.approx(explained, rel=1e-12)

    actual = collect_rows(model.transform(df), "vec_id", "deviation", "whitened")
    assert actual[:2] == [(-2, None, [None] * 3), (-1, None, [None] * 3)]
    deviations = [_scaled_squared_deviation(point, set(points)) for point in points]
    assert [row[:2] for row in actual[2:]] == [
        (row[0], dev) for row, dev in zip(rows, deviations)
    ]
    assert np.allclose([row[2] for row in actual[2:]], whitened, rtol=0, atol=1e-10)


def test_large_mean_and_extreme_outlier_do_not_reduce_accuracy(spark):
    inliers = 2.0**40 + np.random.default_rng(1).integers(-9, 9, (30, 3)) / 256
    rows = list(enumerate([*inliers.tolist(), [2.0**44, 2.0**40, 2.0**40]]))
    df = create_corpus_df(spark, rows, SCHEMA)
    points = _quantize_vectors(rows)
    model = Whitening.fit(df, components=4)
    assert len(model.axes) == 3 and model.identity_error < 1e-9
    assert model.variances[0] > 1e25 * model.variances[1]
    deviations = [
        deviation for _, deviation in collect_rows(model.transform(df).drop("whitened"))
    ]
    assert deviations == [
        _scaled_squared_deviation(point, set(points)) for point in points
    ]


@pytest.mark.parametrize(
    ("vectors", "whitened"),
    [
        ([], []),
        ([[]], [[]]),
        ([[1.0, 2.0], [1.0, 2.0]], [[], []]),
        ([[0.0, 0.0, 5.0], [3.0, 4.0, 5.0]], [[-1.0], [1.0]]),
    ],
)
def test_zero_variance_directions_produce_no_component(spark, vectors, whitened):
    df = create_corpus_df(spark, list(enumerate(vectors)), SCHEMA)
    actual = collect_rows(
        Whitening.fit(df, components=4).transform(df), "vec_id", "whitened"
    )
    assert actual == list(enumerate(map(pytest.approx, whitened)))


def test_query_matches_dense_solver(spark, data_dir):
    rows = sorted(read_table_rows(data_dir, "embeddings", "vec_id", "embedding"))
    points = _quantize_vectors(rows)
    whitened, explained = _whiten_with_dense_solver(points, 4)
    fit_points = np.array(sorted(set(points)))
    deviations = np.square(
        len(fit_points) * np.array(points) - fit_points.sum(axis=0)
    ).sum(axis=1)

    actual = collect_rows(queries.whitened_embeddings(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (vec_id, component, len(fit_points), deviation)
        for (vec_id, _), deviation in zip(rows, deviations)
        for component in (1, 2, 3, 4)
    ]
    metrics = np.array([row[4:] for row in actual]).reshape(len(rows), 4, 3)
    assert np.allclose(metrics[..., 0], whitened, rtol=0, atol=1e-9)
    assert np.allclose(metrics[..., 1], explained, rtol=1e-12, atol=0)
    assert len(set(metrics[..., 2].flat)) == 1 and metrics[0, 0, 2] < 1e-11
