"""Test source mixing: per-source targets, shard assignment and the shuffled output."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from clipkeep.llm import frames, mixing
from clipkeep.llm.mixing import (
    MixConfig,
    assign_blocks_to_shards,
    mix_documents,
    plan_mix,
    with_targets,
)
from tests.llm.corpus import (
    create_documents_df,
    get_texts_by_id,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows

RECIPE = MixConfig(weights=(5, 2, 1), block_words=40, blocks_per_shard=16)
SOURCES = ["hot"] * 5 + ["Zed", "é", "é", "b", None]
ROWS = [(n, generate_text(n, 5 + n % 30), SOURCES[n % 10]) for n in range(400)]


@pytest.mark.parametrize(
    ("sizes", "weights", "share", "expected"),
    [
        ([40, 40], [3, 1], 1, [60, 20]),
        ([2, 10, 88], [5, 2, 1], 1, [6, 30, 64]),
        ([0, 10, 10], [5, 1, 0], 1, [0, 20, 0]),
        ([1, 2], [1, 1], 9, [3, 6]),
        ([], [], 1, []),
    ],
)
def test_redistributes_shortfall_to_other_sources(
    spark, sizes, weights, share, expected
):
    sources_df = spark.createDataFrame(
        zip(sizes, weights), "source_size long, weight long"
    )
    assert_rows(
        with_targets(sources_df, share, max_repeats=3), zip(sizes, weights, expected)
    )


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = Fraction(sizes.total() - sum(targets.values()), sum(weights.values()))
        if not (
            capped_sources := [
                name for name in weights if rate * weights[name] > 3 * sizes[name]
            ]
        ):
            return sizes, targets | {
                name: float(rate * weight) for name, weight in weights.items()
            }
        for source in capped_sources:
            targets[source], _ = 3 * sizes[source], weights.pop(source)


def test_assigns_each_block_to_one_shard_like_a_global_shuffle(spark):
    quotas = [6_000, 0, 13_999, 1]
    rows = assign_blocks_to_shards(spark, quotas, shard_count=199, seed=3).collect()
    blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(row[:2] for row in rows) == blocks
    assert set(Counter(row.shard for row in rows).values()) == {100, 101}
    first_source_counts = np.bincount([row.shard for row in rows if row.colour == 0])
    assert first_source_counts.var() == pytest.approx(100 * 0.3 * 0.7, rel=0.3)


def test_shard_slots_avoid_int64_overflow():
    quotas = np.array([3 * 10**11, 7, 10**11])
    expected_offsets = np.zeros(3, np.int64)
    for shard in range(5):
        offsets, counts = mixing.compute_shard_slots(quotas, shard, 5, seed=1)
        assert (offsets == expected_offsets).all() and abs(
            counts.sum() - quotas.sum() / 5
        ) < 1
        assert counts[0] == pytest.approx(3 * counts[2], rel=1e-3)
        expected_offsets = offsets + counts
    assert (expected_offsets == quotas).all()


def assert_meets_targets(spark, rows):
    plan_rows = plan_mix(create_documents_df(spark, rows), RECIPE).collect()
    sizes, targets = reference_targets(rows)
    assert len(plan_rows) == len(rows) and any(
        targets[name] == 3 * sizes[name] for name in sizes
    )
    for source, target in targets.items():
        source_rows, size = [row for row in plan_rows if row.source == source], sizes[
            source
        ]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, target)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert {len(row.shards) for row in source_rows} <= {
            target // size,
            -(-target // size),
        }
        assert all(
            len(row.shards) == -(-row.taken // row.size) <= 3 for row in source_rows
        )
    return plan_rows


def test_plan_meets_word_targets_and_is_deterministic(spark):
    rows = [*ROWS, (400, generate_text(0, 20_000), "one huge text")]
    plan_rows = assert_meets_targets(spark, rows)
    assert_rows(
        plan_mix(create_documents_df(spark, rows[::-1]).repartition(3), RECIPE),
        plan_rows,
    )


def test_source_count_can_exceed_colour_and_broadcast_limits(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COLOURS", 4)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    assert_meets_targets(spark, [(n, text, f"site {n % 150}") for n, text, _ in ROWS])


def test_deduplication_breaks_ties_on_all_columns(spark):
    rows = [(1, "b", "web", "en"), (1, "a", "web", "fr"), (1, "a", "web", "de")]
    for input_rows in (rows, rows[::-1]):
        docs_df = spark.createDataFrame(
            input_rows, "doc_id long, text string, source string, lang string"
        )
        assert_rows(
            frames.deduplicate_by_key(docs_df.coalesce(1), "doc_id", "text"), rows[2:]
        )


def test_mix_contains_each_planned_copy_at_a_unique_position(spark):
    rows = [*ROWS, *make_edge_case_rows(1000)]
    config = MixConfig(
        {"web": 1, "hot": 1, None: 1}, share=2, block_words=500, blocks_per_shard=40
    )
    plan = {
        row.doc_id: row
        for row in plan_mix(create_documents_df(spark, rows), config).collect()
    }
    assert {doc_id: row.size for doc_id, row in plan.items()} == {
        doc_id: len((text or "").split())
        for doc_id, text in get_texts_by_id(rows).items()
    }
    assert not any(
        row.shards for row in plan.values() if not row.size or row.source == "b"
    )

    mixed_rows = mix_documents(create_documents_df(spark, rows), config).collect()
    planned_copies = [
        (doc_id, *copy)
        for doc_id, row in plan.items()
        for copy in enumerate(row.shards)
    ]
    assert sorted((row.doc_id, row["copy"], row.shard) for row in mixed_rows) == sorted(
        planned_copies
    )
    texts = get_texts_by_id(rows)
    word_counts = Counter()
    for row in mixed_rows:
        assert row.text == " ".join(texts[row.doc_id].split()[: row.cut_after])
        word_counts[row.doc_id] += len(row.text.split())
    assert word_counts == Counter({doc_id: row.taken for doc_id, row in plan.items()})
    assert all(row.size == "mine" for row in mixed_rows)
    largest_shard = max(
        Counter(row.shard for row in mixed_rows).items(), key=lambda item: item[1]
    )[0]
    positions, ids = zip(
        *sorted(
            (row.position, row.doc_id)
            for row in mixed_rows
            if row.shard == largest_shard
        )
    )
    assert positions == tuple(range(1, len(ids) + 1)) and list(ids) != sorted(ids)


def test_truncates_long_text_at_correct_word_boundary(spark):
    text = " \n" + generate_text(0, 70_000).replace(" ", "\t ")
    (row,) = mix_documents(
        create_documents_df(spark, [(1, text)]), MixConfig([1], share=0.9)
    ).collect()
    assert text.startswith(row.text) and row.text.split() == text.split()[:63_000]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    assert mix_documents(create_documents_df(spark, rows), RECIPE).count() == 0
