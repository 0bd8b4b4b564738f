"""Test the minimal perfect hash, and line deduplication against a dict-based reference."""

import random
import string
from collections import defaultdict

import numpy as np
import pytest

from clipkeep.llm import line_dedup
from clipkeep.llm.line_dedup import build_line_index, drop_shared_lines
from clipkeep.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    create_documents_df,
    get_texts_by_id,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BOUNDARY_LINES = [
    "123456789",
    "1234567890",
    "🎬" * 9,
    "🎬" * 10,
    "École de ski",
    "école de ski",
    "",
]


def make_text(seed):
    rng = random.Random(seed)
    lines = [generate_text(rng.randrange(150), 4) for _ in range(rng.randint(0, 5))]
    lines += [
        *rng.choices(BOUNDARY_LINES, k=2),
        "in every document",
        generate_text(1_000 + seed, 9),
    ]
    formatters = [str, str.upper, " \t{}\x0b\x0c\r".format, "{}\xa0".format]
    return "\n".join(
        rng.choice(formatters)(line) for line in rng.choices(lines, k=len(lines) + 2)
    )


ROWS = [
    *((n - 20, make_text(n)) for n in range(120)),
    *make_edge_case_rows(200),
    (300, generate_text(-1, 70_000)),
]


def reference_line_dedup(rows, min_docs):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)

    lines_by_doc = {
        doc_id: (text or "").split("\n")
        for doc_id, text in get_texts_by_id(rows).items()
    }
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            if len(normalize(line)) >= 10:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, lines in lines_by_doc.items():
        lines_with_ids = ((line, doc_ids_by_line[normalize(line)]) for line in lines)
        retained_lines = [
            line
            for line, ids in lines_with_ids
            if len(ids) < min_docs or min(ids) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize("count", [0, 1, 2, 63, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[::2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.words) < 3.5 * count + 512


def test_small_index_is_probed_without_join_or_shuffle(spark):
    rows = get_texts_by_id(ROWS).items()
    deduped_df = drop_shared_lines(create_documents_df(spark, rows))
    assert_rows(deduped_df, reference_line_dedup(rows, 2))
    assert not any(
        operator in get_physical_plan(deduped_df) for operator in ("Join", "Exchange")
    )


@pytest.mark.parametrize("resident_keys", [line_dedup.RESIDENT_KEYS, 0])
def test_sharded_index_is_reusable_across_thresholds(
    spark, monkeypatch, out_dir, resident_keys
):
    monkeypatch.setattr(line_dedup, "RESIDENT_KEYS", resident_keys)
    docs_df = create_documents_df(spark, ROWS)
    index = build_line_index(docs_df, path=out_dir, shard_keys=2)
    assert index.shards > 30
    for min_docs in (2, 4):
        deduped_df = drop_shared_lines(docs_df, min_docs=min_docs, index=index)
        assert_rows(deduped_df, reference_line_dedup(ROWS, min_docs))


def test_duplicate_ids_keep_lexicographically_smallest_text(spark):
    rows = [
        (1, "the second text"),
        (1, "the first text"),
        (2, "the second text\nthe first text"),
    ]
    expected = [(1, 1, 0, "the first text"), (2, 2, 1, "the second text")]
    assert_rows(drop_shared_lines(create_documents_df(spark, rows)), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a line that only repeats here\n" * 3), (2, None)]]
)
def test_removes_nothing_without_cross_document_duplicates(spark, rows):
    assert_rows(
        drop_shared_lines(create_documents_df(spark, rows)),
        reference_line_dedup(rows, 2),
    )
