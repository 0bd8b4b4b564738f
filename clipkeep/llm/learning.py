"""Shared text classifier utilities: holdout split, bounded sampling and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.session import checkpoint

_NEWTON_STEPS = 100


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col``, aliased as ``label``, for the training split."""
    train_df = labels.where(~is_held_out(F.col("doc_id")))
    return train_df.select("doc_id", F.col(label_col).alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic pseudorandom sample of at most ``max_rows`` labelled documents.

    The result has ``text``, ``label`` and the sampling hash ``draw``. Labels other than 0 and 1,
    documents with conflicting labels, and null or empty texts carry no training signal and are
    dropped. Rows are deduplicated by id.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    hashed_labels = valid_labels.select(
        "doc_id", "label", F.xxhash64("doc_id").alias("draw")
    )
    texts = docs.select("doc_id", "text").where(F.col("text") != "")
    return checkpoint(
        texts.join(F.broadcast(hashed_labels.orderBy("draw").limit(max_rows)), "doc_id")
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "draw")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior_mean: np.ndarray,
    precision: np.ndarray | float,
) -> np.ndarray:
    """Fit maximum a posteriori (MAP) logistic regression coefficients with Newton's method.

    A Gaussian prior with the given ``precision`` keeps the coefficients finite when the classes
    are perfectly separable. Empty input returns ``prior_mean``.
    """
    precision = np.broadcast_to(precision, prior_mean.shape)

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = np.logaddexp(0, logits).sum() - labels @ logits
        return log_loss + precision @ (coefficients - prior_mean) ** 2 / 2

    weights = prior_mean.astype(float)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - labels) + precision * (weights - prior_mean)
        hessian = features.T * (probs * (1 - probs)) @ features + np.diag(precision)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def fit_isotonic(
    values: np.ndarray, labels: np.ndarray
) -> tuple[list[float], list[float]]:
    """Fit an isotonic regression of labels on values and return its knots' x and y coordinates.

    Uses the pool adjacent violators algorithm (PAVA). One pseudocount per label keeps the
    probabilities strictly between 0 and 1, and gives a constant 0.5 for empty input.
    """
    pools: list[tuple[float, float, int, int]] = []
    for value, label in sorted(zip(values.tolist(), labels.tolist())):
        low, positives, count = value, label, 1
        while pools and (
            pools[-1][1] == low or pools[-1][2] / pools[-1][3] >= positives / count
        ):
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, value, positives, count))
    min_prob = 1 / ((labels == 0).sum() + 2)
    max_prob = 1 - 1 / ((labels == 1).sum() + 2)
    knots = {
        knot: float(min_prob + (max_prob - min_prob) * positives / count)
        for *bounds, positives, count in pools or [(0.0, 0.0, 0, 1)]
        for knot in bounds
    }
    return list(knots), list(knots.values())


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the logistic (sigmoid) function."""
    return 1 / (1 + F.exp(-log_odds))
