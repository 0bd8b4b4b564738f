"""Test exact spectra against their definitions and whitening against NumPy's eigensolver."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipkeep.llm import spectrum
from clipkeep.llm.whitening import fit_whitening, whiten
from tests.llm.corpus import add_conflicting_columns


def table(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def reference_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm."""
    coefficients, product = [1], 0 * matrix
    for step in range(1, len(matrix) + 1):
        product = matrix @ (
            product + np.eye(len(matrix), dtype=object) * coefficients[0]
        )
        coefficients.insert(0, -product.trace() // step)
    return coefficients


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 7), st.integers(0, 10**6), st.sampled_from([2, 3, 2**31 - 1]))
def test_hessenberg_reduction_preserves_characteristic_polynomial(size, seed, prime):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, prime, (size, size)) * (rng.random((size, size)) < 0.6)
    expected = [
        value % prime
        for value in reference_characteristic_polynomial(matrix.astype(object))
    ]
    assert spectrum.polynomial_modulo(matrix, prime).tolist() == expected


def test_reconstructs_exact_polynomial_from_residues(spark):
    points = np.random.default_rng(0).integers(-(2**60), 2**60, (9, 12)).astype(object)
    matrix = points.T @ points
    polynomial = spectrum.characteristic_polynomial(spark, matrix)
    assert polynomial == reference_characteristic_polynomial(matrix)
    assert len(spectrum.largest_roots(polynomial, 12)) == 9


def test_repeated_close_and_tiny_eigenvalues_have_orthonormal_eigenvectors():
    hadamard = np.kron(np.kron(*[[[1, 1], [1, -1]]] * 2), [[1, 1], [1, -1]]).astype(
        object
    )
    diagonal = [10**30 + 1, 10**30, 5, 5, 5, 1, 0, 0]
    matrix = hadamard.T @ np.diag(np.array(diagonal, object)) @ hadamard
    roots = spectrum.largest_roots(reference_characteristic_polynomial(matrix), 8)
    assert len(roots) == 6
    assert all(
        abs(root / (8 * value) - 1) < Fraction(1, 2**127)
        for root, value in zip(roots, diagonal)
    )
    projections = (
        spectrum.eigenvectors(matrix, roots) @ hadamard.T.astype(float) / math.sqrt(8)
    )
    assert np.allclose(projections @ projections.T, np.eye(6), atol=1e-14)
    assert np.abs(projections[np.not_equal.outer(diagonal[:6], diagonal)]).max() < 1e-14


@pytest.mark.parametrize(("spread", "centre"), [(1, 0), (1e4, -1e12)])
def test_whitening_matches_numpy_eigensolver(spark, spread, centre):
    rng = np.random.default_rng(1)
    matrix = (
        rng.standard_normal((300, 10)) @ rng.standard_normal((10, 10)) * spread + centre
    )
    rows = list(enumerate([*matrix.tolist(), *[matrix[0].tolist()] * 150]))
    model = fit_whitening(table(spark, rows), components=4)

    points = np.floor(256 * matrix) - 256 * centre
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(points.T, bias=True))
    eigenvalues = eigenvalues[::-1]
    eigenvectors = eigenvectors[:, :-5:-1]
    eigenvectors *= np.sign(eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(4)])
    expected = (points - points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues[:4])
    actual = [
        row.whitened
        for row in whiten(table(spark, rows), model).orderBy("vec_id").collect()
    ]
    assert model.count == 300 and model.identity_error < 1e-12
    assert np.allclose(model.explained, eigenvalues[:4] / eigenvalues.sum(), rtol=1e-12)
    assert (
        np.allclose(actual[:300], expected, atol=1e-10)
        and actual[300:] == [actual[0]] * 150
    )

    reordered_model = fit_whitening(
        table(spark, rows[::-1]).repartition(3), components=4
    )
    assert reordered_model.components.tolist() == model.components.tolist()


def test_drops_invalid_vectors_and_zero_variance_components(spark):
    valid_rows = [(1, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (None, [1.001]), (2, [])]
    invalid_vectors = [
        None,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [-math.inf, 0.0, 0.0, 0.0],
    ]
    vectors_df = table(spark, [*valid_rows, *enumerate(invalid_vectors, 10)])
    model = fit_whitening(vectors_df, components=4)
    assert (model.count, model.sums, model.variances, model.explained) == (
        2,
        (256, 0, 0),
        (128**2,),
        (1,),
    )
    actual = [(row.vec_id, row.whitened) for row in whiten(vectors_df, model).collect()]
    assert actual == [(1, [1.0]), (1, [1.0]), (None, [1.0]), (2, [-1.0])]


def test_values_are_clamped_to_int64_range(spark):
    model = fit_whitening(table(spark, [(1, [1e300]), (2, [-1e300])]), components=1)
    assert (
        model.sums == (-1,)
        and model.variances == (2.0**126,)
        and model.identity_error < 1e-12
    )


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]])
def test_fewer_than_two_distinct_points_yield_no_components(spark, rows):
    vectors_df = table(spark, rows)
    whitened_df = whiten(vectors_df, fit_whitening(vectors_df, components=4))
    assert [row.whitened for row in whitened_df.collect()] == [[]] * len(rows)
