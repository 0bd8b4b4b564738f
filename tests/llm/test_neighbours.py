"""Test prefix forest nearest-neighbour search against exact brute-force search."""

import math

import numpy as np
import pytest

from clipkeep.llm.neighbours import (
    PrefixForest,
    SearchConfig,
    nearest_neighbours,
    search_shards,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows


def table(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


@pytest.mark.parametrize(("recall", "least_share"), [(0.95, 0.95), (1.0, 1.0)])
def test_meets_recall_target_on_random_vectors(spark, recall, least_share):
    matrix = np.random.default_rng(0).standard_normal((6_000, 48))
    vectors_df = table(spark, list(enumerate(matrix.tolist())))
    config = SearchConfig(recall, trees=32, shard_rows=3_000, block_rows=100)
    rows = nearest_neighbours(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, 5, config
    ).collect()

    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ground_truth = {
        (q, int(n))
        for q in range(0, 6_000, 20)
        for n in np.argsort(-normalized @ normalized[q])[1:6]
    }
    assert len(rows) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) >= least_share * len(ground_truth)
    assert all(
        abs(row.score - normalized[row.query_id] @ normalized[row.vec_id]) < 1e-12
        for row in rows
    )


def test_search_on_clustered_data_scans_few_candidates():
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((500, 64)).repeat(20, axis=0) + rng.normal(
        0, 0.3, (10_000, 64)
    )
    forest = PrefixForest(matrix, trees=64, seed=0)
    exclude_mask = np.arange(len(matrix)) == 0
    candidates, _ = forest.search(
        matrix[0], forest.hash(matrix[:1])[:, 0], exclude_mask, k=5, recall=0.95
    )
    assert (
        5 <= (candidates < 20).sum() and len(candidates) < 100 and 0 not in candidates
    )


def test_query_on_clustered_data_probes_few_shards(spark):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((400, 32)).repeat(20, axis=0) + rng.normal(
        0, 0.2, (8_000, 32)
    )
    vectors_df = table(spark, list(enumerate(matrix.tolist())))
    config = SearchConfig(trees=16, shard_rows=125)
    shard_results = search_shards(
        vectors_df.where("vec_id % 40 = 0"), vectors_df, 5, config
    ).collect()
    assert len(shard_results) < 200 * 64 / 4

    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ground_truth = {
        (q, int(n))
        for q in range(0, 8_000, 40)
        for n in np.argsort(-normalized @ normalized[q])[1:6]
    }
    assert (
        len(
            ground_truth
            & {(row.query_id, n) for row in shard_results for n in row.vec_id}
        )
        >= 0.95 * 1_000
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    rows = [(n, [0.1, 0.7, 0.3] if n % 3 else [n + 1.0, -1.0, 0.0]) for n in range(900)]
    vectors_df = table(spark, rows)
    neighbours_df = nearest_neighbours(
        vectors_df.where("vec_id = 2"), vectors_df, 3, SearchConfig(shard_rows=200)
    )
    assert_rows(neighbours_df, [(2, 1, 1, 1.0), (2, 2, 4, 1.0), (2, 3, 5, 1.0)])


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (3, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = nearest_neighbours(
        vectors_df.where("vec_id NOT IN (2, 3)"), vectors_df
    )
    assert_rows(neighbours_df, [(1, 1, 2, math.sqrt(0.5)), (1, 2, 3, -1.0)])
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).count() == 0
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).count() == 0
