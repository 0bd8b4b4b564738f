"""Compute the top eigenvalues and eigenvectors of a positive semi-definite integer matrix.

The characteristic polynomial is exact: Spark tasks compute it modulo many primes by Hessenberg
reduction, and the results are combined with the Chinese remainder theorem (Cohen, "A Course in
Computational Algebraic Number Theory", 1993, section 2.2). Its roots are isolated in integer
arithmetic, so the rank and eigenvalue multiplicities need no numerical tolerance. Inverse iteration
in high-precision decimals then finds the eigenspace of each root.

Matrices are numpy arrays of Python integers. Polynomials are lists of coefficients in ascending
order of degree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from clipkeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Roots are refined to this many significant bits.
ROOT_BITS = 128

# Primes lie between 2^30 and 2^31, so the product of two residues fits in an int64.
_PRIME_BITS = 30
_ITERATIONS = 3


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of ``det(t * I - matrix)``."""
    size = len(matrix)
    # The absolute values of the coefficients sum to the product of all (1 + eigenvalue).
    bound = (2 + matrix.trace() // max(size, 1)) ** size
    primes = list(islice(_iter_primes(), (2 * bound).bit_length() // _PRIME_BITS + 1))

    def compute_residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prime in (primes[index] for index in batch["id"].to_pylist()):
                residues = polynomial_modulo((matrix % prime).astype(np.int64), prime)
                yield pa.record_batch({"prime": [prime], "residues": [residues]})

    num_partitions = min(len(primes), spark.sparkContext.defaultParallelism)
    residues_df = spark.range(len(primes), numPartitions=num_partitions).mapInArrow(
        compute_residues, "prime bigint, residues array<bigint>"
    )
    coeffs, modulus = np.zeros(size + 1, object), 1
    for prime, residues in residues_df.collect():
        correction = (
            (np.array(residues, object) - coeffs % prime)
            * pow(modulus, -1, prime)
            % prime
        )
        coeffs, modulus = coeffs + correction * modulus, modulus * prime
    return [coeff - modulus if 2 * coeff > modulus else coeff for coeff in coeffs]


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return the characteristic polynomial of an int64 residue matrix modulo ``prime``.

    In Hessenberg form, the polynomial of each leading principal submatrix follows by recurrence
    from those of the smaller ones.
    """
    hessenberg = _to_hessenberg(matrix, prime)
    size = len(matrix)
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    polynomials[0, 0] = 1
    subdiag_products = np.ones(size, np.int64)
    for k in range(size):
        subdiag_products[:k] = subdiag_products[:k] * hessenberg[k, k - 1] % prime
        factors = hessenberg[: k + 1, k] * subdiag_products[: k + 1] % prime
        expansion = (factors[:, None] * polynomials[: k + 1] % prime).sum(axis=0)
        polynomials[k + 1] = (np.roll(polynomials[k], 1) - expansion) % prime
    return polynomials[size]


def largest_roots(polynomial: Sequence[int], count: int) -> list[Fraction]:
    """Return up to ``count`` positive roots in descending order, repeated by multiplicity.

    All roots must be real and non-negative, so that Descartes' rule of signs gives the exact number
    of roots above any point. Bisection on that count isolates a root, which is then refined using
    only the sign of the polynomial's value, as that is cheaper to compute.
    """
    deflated = polynomial[next(i for i, coeff in enumerate(polynomial) if coeff) :]
    degree = len(deflated) - 1
    if not degree:
        return []
    # The magnitude of the second-highest coefficient is the sum of the roots, which bounds them.
    brackets = [(Fraction(0), degree, Fraction(1 << deflated[-2].bit_length()), 0)]
    roots: list[Fraction] = []
    while brackets and len(roots) < count:
        low, above_low, high, above_high = brackets.pop()
        if above_low == above_high:
            continue
        if (high - low) * 2**ROOT_BITS <= low:
            roots += [high] * (above_low - above_high)
            continue
        mid = (low + high) / 2
        shifted = _taylor_coefficients(deflated, mid)
        if above_low - above_high == 1:
            above_mid = above_high + (next(shifted) * (-1) ** above_high < 0)
        else:
            above_mid = sum(a != b for a, b in pairwise(c > 0 for c in shifted if c))
        brackets += (low, above_low, mid, above_mid), (mid, above_mid, high, above_high)
    return roots[:count]


def eigenvectors(matrix: np.ndarray, roots: Sequence[Fraction]) -> np.ndarray:
    """Return orthonormal eigenvectors as float64 rows, each with its dominant entry positive.

    A root that is listed k times yields k orthogonal vectors from its eigenspace.
    """
    guesses = np.random.default_rng(0).integers(
        -(2**30), 2**30, (len(roots), len(matrix))
    )
    basis: list[np.ndarray] = []
    to_decimal = np.frompyfunc(Decimal, 1, 1)
    for root, guess in zip(roots, guesses.astype(object)):
        precision = (2 * ROOT_BITS + int(matrix.trace() / root).bit_length()) // 3
        with localcontext(prec=precision):
            # Offset the shift from the root so the system is nearly singular but still solvable.
            shift = (
                Decimal(root.numerator)
                / root.denominator
                * (1 + Decimal(2) ** -ROOT_BITS / 3)
            )
            lu, perm = _lu_factor(to_decimal(matrix) - np.diag([shift] * len(matrix)))
            vector = to_decimal(guess)
            for _ in range(_ITERATIONS):
                vector = _lu_solve(lu, vector[perm])
                for basis_vector in basis:
                    vector -= basis_vector * (basis_vector @ vector)
                vector /= (vector @ vector).sqrt()
            basis.append(vector if max(vector, key=abs) > 0 else -vector)
    return np.array(basis, float).reshape(len(roots), len(matrix))


def _iter_primes() -> Iterator[int]:
    limit = 2 ** (_PRIME_BITS + 1)
    divisors = np.arange(3, math.isqrt(limit) + 1, 2)
    return (
        number
        for number in range(limit - 1, limit // 2, -2)
        if (number % divisors).all()
    )


def _to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return a similar matrix in upper Hessenberg form (zero below the first subdiagonal)."""
    reduced = matrix.copy()
    for row in range(1, len(reduced) - 1):
        pivot = row + int(reduced[row:, row - 1].argmax())
        if not reduced[pivot, row - 1]:
            continue
        reduced[[row, pivot]] = reduced[[pivot, row]]
        reduced[:, [row, pivot]] = reduced[:, [pivot, row]]
        below = slice(row + 1, None)
        factors = (
            reduced[below, row - 1] * pow(int(reduced[row, row - 1]), -1, prime) % prime
        )
        reduced[below] = (reduced[below] - np.outer(factors, reduced[row])) % prime
        reduced[:, row] += (reduced[:, below] * factors % prime).sum(axis=1)
        reduced[:, row] %= prime
    return reduced


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the Taylor coefficients at ``point``, constant term first."""
    numerator, denominator = point.as_integer_ratio()
    coeffs = [coeff * denominator**i for i, coeff in enumerate(reversed(polynomial))]
    while coeffs:
        coeffs = list(accumulate(coeffs, lambda acc, coeff: acc * numerator + coeff))
        yield coeffs.pop()


def _lu_factor(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """LU-factorise ``matrix`` in place with partial pivoting; return it and the row permutation."""
    perm = np.arange(len(matrix))
    for row in range(len(matrix) - 1):
        pivot = row + int(abs(matrix[row:, row]).argmax())
        matrix[[row, pivot]], perm[[row, pivot]] = (
            matrix[[pivot, row]],
            perm[[pivot, row]],
        )
        below = slice(row + 1, None)
        matrix[below, row] /= matrix[row, row]
        matrix[below, below] -= np.outer(matrix[below, row], matrix[row, below])
    return matrix, perm


def _lu_solve(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for row in range(1, len(vector)):
        vector[row] -= lu[row, :row] @ vector[:row]
    for row in reversed(range(len(vector))):
        vector[row] /= lu[row, row]
        vector[:row] -= lu[:row, row] * vector[row]
    return vector
