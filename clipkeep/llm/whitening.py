"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

Vectors are first quantized to integers. Their sums and products are then exact, so the fit is
bit-for-bit reproducible under any partitioning, and ``spectrum`` can solve it exactly. Only a
matrix sized by the embedding dimension is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.llm.spectrum import characteristic_polynomial, eigenvectors, largest_roots
from clipkeep.llm.tasks import ensure_batch_limit
from clipkeep.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# Integers are split into digits of this many bits for multiplication. Sums of digit products are
# exact in float64 over _ROWS_PER_PRODUCT rows and fit in int64 over _ROWS_PER_SUM rows.
_DIGIT_BITS = 16
_ROWS_PER_PRODUCT = 2**20
_ROWS_PER_SUM = 2**27


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening model fitted to ``count`` distinct quantized points with coordinate ``sums``.

    ``components`` has one unit vector per row, in descending order of ``variances``. ``explained``
    holds the explained variance ratios. ``identity_error`` is the largest measured absolute
    difference between the covariance matrix of the whitened points and the identity matrix.
    """

    scale: float
    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: tuple[float, ...]
    explained: tuple[float, ...]
    identity_error: float

    def project(self, point: Column) -> Column:
        """Return the whitened coordinates of a quantized point."""
        return _build_projection(
            point, self.count, self.sums, self.components, self.variances
        )


def fit_whitening(
    vectors: DataFrame, components: int, scale: float = 256
) -> WhiteningModel:
    """Fit a model to the distinct points ``floor(scale * embedding)``, so duplicates add no weight.

    Uses the population covariance. Zero-variance directions cannot be whitened and are dropped, so
    fewer than two points yield no components. Repeated eigenvalues get an arbitrary but
    deterministic orthonormal basis of their eigenspace. Input rows are handled as in ``whiten``.
    """
    if components < 1 or not scale > 0:
        raise ValueError("components and scale must be positive")
    quantized = _quantize_vectors(vectors, scale)
    dim = quantized.agg(F.max(F.size("point"))).first()[0] or 0
    padded = F.concat("point", F.array_repeat(F.lit(0), dim - F.size("point"))).alias(
        "point"
    )
    points = checkpoint(quantized.select(padded).distinct())
    moments = _compute_moments(points, dim)
    count, sums = moments[0, 0], moments[0, 1:]
    scatter = count * moments[1:, 1:] - np.outer(sums, sums)

    roots = largest_roots(
        characteristic_polynomial(vectors.sparkSession, scatter), components
    )
    variances = tuple(float(root / count**2) for root in roots)
    params = count, tuple(sums), eigenvectors(scatter, roots), variances
    explained = tuple(float(root / scatter.trace()) for root in roots)
    whitened = points.select(
        _build_projection(F.col("point"), *params).alias("whitened")
    )
    return WhiteningModel(
        scale, *params, explained, _compute_identity_error(whitened, len(roots))
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, the quantized ``point`` and its ``whitened`` values, without a shuffle.

    Vectors that are null or contain a null or non-finite element are dropped. The rest are
    zero-padded or truncated to the model's dimension, and values outside the int64 range are
    clamped. Duplicate rows and null ids are whitened like any other row, extra columns are
    ignored, and empty input produces empty output.
    """
    return _quantize_vectors(vectors, model.scale).withColumn(
        "whitened", model.project(F.col("point"))
    )


def _quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    ensure_batch_limit(vectors.sparkSession)
    embedding = F.col("embedding").cast("array<double>")
    point = F.transform(embedding, lambda x: F.floor(x * scale)).alias("point")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return vectors.where(is_finite).select("vec_id", point)


def _compute_moments(points: DataFrame, dim: int) -> np.ndarray:
    """Compute the exact Gram matrix of the coordinates, with a constant 1 as coordinate 0."""
    upper_indices = np.triu_indices(dim + 1)

    def to_batches(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for digit_position, values in sums.items():
            columns = [
                np.full(len(values), digit_position),
                np.arange(len(values)),
                values,
            ]
            yield pa.record_batch(columns, names=["place", "cell", "value"])

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, row_count = {}, 0
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_PRODUCT):
                matrix = _to_matrix(
                    batch["point"][start : start + _ROWS_PER_PRODUCT], dim
                )
                digits = list(enumerate(_split_digits(np.insert(matrix, 0, 1, axis=1))))
                for (i, left), (j, right) in product(digits, digits):
                    products = (left.T @ right)[upper_indices].astype(np.int64)
                    sums[i + j] = sums.get(i + j, 0) + products
                if (row_count := row_count + len(matrix)) >= _ROWS_PER_SUM:
                    yield from to_batches(sums)
                    sums, row_count = {}, 0
        yield from to_batches(sums)

    totals = (
        points.mapInArrow(
            compute_partial_sums, "place bigint, cell bigint, value bigint"
        )
        .groupBy("place", "cell")
        .agg(F.sum(F.col("value").cast("decimal(28,0)")))
    )
    upper = np.zeros(len(upper_indices[0]), object)
    moments = np.zeros((dim + 1, dim + 1), object)
    for digit_position, cell, value in zip(*totals.toArrow().to_pydict().values()):
        upper[cell] += int(value) << _DIGIT_BITS * digit_position
    moments[upper_indices] = moments.T[upper_indices] = upper
    return moments


def _split_digits(matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each element's digits, least significant first, as doubles with the element's sign."""
    signs = np.sign(matrix).astype(float)
    remaining = np.abs(matrix).astype(np.uint64)
    while remaining.any():
        yield signs * (remaining & 2**_DIGIT_BITS - 1)
        remaining >>= _DIGIT_BITS


def _to_matrix(points: pa.Array, dim: int) -> np.ndarray:
    lengths = points.value_lengths().to_numpy()
    matrix = np.zeros((len(points), lengths.max(initial=dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = points.flatten().to_numpy()
    return matrix[:, :dim]


def _build_projection(
    point: Column,
    count: int,
    sums: tuple[int, ...],
    components: np.ndarray,
    variances: tuple[float, ...],
) -> Column:
    # Subtract the mean as a high and a low part to preserve precision far from the origin.
    means = [Fraction(total, count) for total in sums]
    mean_hi = np.array(means, float)
    mean_lo = np.array([mean - Fraction(hi) for mean, hi in zip(means, mean_hi)], float)
    weights = components / np.sqrt(variances)[:, None]

    @F.arrow_udf("array<double>")
    def project(points: pa.Array) -> pa.Array:
        # Unlike matmul, einsum gives bit-identical results for identical points.
        values = np.einsum(
            "ij,kj->ik", _to_matrix(points, len(mean_hi)) - mean_hi - mean_lo, weights
        )
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * len(weights), values.ravel()
        )

    return project(point)


def _compute_identity_error(points: DataFrame, dim: int) -> float:
    whitened = F.col("whitened")
    errors = [
        F.abs(F.covar_pop(whitened[row], whitened[column]) - int(row == column))
        for row, column in combinations_with_replacement(range(dim), 2)
    ]
    return max(points.agg(*errors).first()) if errors else 0.0
