"""Test packed count aggregation against ``collections.Counter``."""

import random
from collections import Counter

import pytest

from clipkeep.llm import tallies
from tests.support import assert_rows


@pytest.mark.parametrize("range_count", [1, 40])
def test_totals_are_exact_for_extreme_hashes_and_counts(spark, range_count):
    rng = random.Random(range_count)
    hashes = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(200)),
    ]
    keys = [
        *((key_hash, None) for key_hash in hashes),
        (7, b""),
        (7, b"same hash"),
        (-9, "é\0".encode()),
    ]
    rows = [
        (key_hash, rng.choice([1, 2, 2**40]), name)
        for key_hash, name in rng.choices(keys, k=3_000)
    ]
    expected = Counter()
    for key_hash, count, name in rows:
        expected[key_hash if name is None else None, name] += count
    counts_df = spark.createDataFrame(rows, "hash long, count long, name binary")
    totals_df = tallies.totals(counts_df, iter, range_count, least=2**42).select(
        "hash", "name", "count"
    )
    assert_rows(
        totals_df, ((*key, count) for key, count in expected.items() if count >= 2**42)
    )
