"""Test benchmark contamination detection against a brute-force comparison of every window and item."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash

from clipkeep.llm import decontamination, frames
from clipkeep.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    within_radius,
)
from clipkeep.llm.expressions import to_signed_int64
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows

TEMPLATE = "which of the following answers is right"
BENCHMARK_ITEMS = [
    f"{TEMPLATE * (n % 2)} {generate_text(100 + n, 14 + 9 * n)}" for n in range(8)
] + ["la di " * 9]


def create_benchmark_df(spark, items):
    return add_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def reference_fingerprint(shingle_weights):
    votes = Counter()
    for shingle, weight in shingle_weights.items():
        shingle_hash = 42
        for word in shingle:
            shingle_hash = xxhash.xxh64_intdigest(word.encode(), shingle_hash)
        votes.update({bit: weight for bit in range(64) if shingle_hash >> bit & 1})
    return sum(
        1 << bit for bit, vote in votes.items() if 2 * vote > shingle_weights.total()
    )


def reference_contamination(doc_id, text, radius=ContaminationConfig.radius):
    doc_freq = Counter(
        shingle for item in BENCHMARK_ITEMS for shingle in set(shingles(item))
    )

    def compute_tf_idf(terms):
        idf = (
            round(1000 * math.log1p(len(BENCHMARK_ITEMS) / max(doc_freq[term], 1)))
            for term in terms
        )
        return Counter(
            {term: weight * terms.count(term) for term, weight in zip(terms, idf)}
        )

    doc_shingles = shingles(text)
    for item_id, item in enumerate(map(shingles, BENCHMARK_ITEMS)):
        matches, item_weights = [], compute_tf_idf(item)
        for start in range(max(len(doc_shingles) - len(item), 0) + 1):
            window_weights = compute_tf_idf(doc_shingles[start : start + len(item)])
            similarity = (window_weights & item_weights).total() / max(
                window_weights.total(), item_weights.total()
            )
            if similarity >= 0.8:
                distance = (
                    reference_fingerprint(window_weights)
                    ^ reference_fingerprint(item_weights)
                ).bit_count()
                matches += [(-similarity, start, distance)] * (distance <= radius)
        if matches:
            yield doc_id, item_id, *min(matches)[1:], -min(matches)[0]


def make_contaminated_text(seed):
    """Embed an intact, truncated, edited or reformatted benchmark item in unrelated text."""
    rng = random.Random(seed)
    words = BENCHMARK_ITEMS[seed % len(BENCHMARK_ITEMS)].split()
    edit_pos = rng.randrange(len(words))
    variants = [
        words,
        words[2:],
        words[:edit_pos],
        [*words[:edit_pos], "other", *words[edit_pos + 1 :]],
    ]
    passage = rng.choice([" ", "!!\n"]).join(variants[seed % 4])
    prefix, suffix = (
        generate_text(seed + offset, rng.choice([0, 3, 40])) for offset in (200, 300)
    )
    return f"{prefix} {rng.choice([passage, passage.upper()])} {suffix}"


@pytest.mark.parametrize("broadcast_rows", [frames.MAX_BROADCAST_ROWS, -1])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [
        *((n, make_contaminated_text(n)) for n in range(60)),
        (60, f"{BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[0]}"),
    ]
    expected = [match for row in rows for match in reference_contamination(*row)]
    assert {match[0] for match in expected if match[4] == 1} >= set(range(0, 61, 4))
    assert any(match[4] < 1 for match in expected)
    assert_rows(
        find_contamination(
            create_documents_df(spark, rows),
            create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
        ),
        expected,
    )


def test_detects_matches_near_similarity_threshold(spark):
    def make_near_duplicate(seed):
        """Return a benchmark item with the last fifth of its words replaced."""
        words = BENCHMARK_ITEMS[2 * (seed % 4)].split()
        num_replaced = (len(words) - 4) // 5
        return f"{' '.join(words[:-num_replaced])} {generate_text(1_000 + seed, num_replaced)}"

    rows = [(n, make_near_duplicate(n)) for n in range(400)]
    similarities = {
        match[:2]: match[4]
        for row in rows
        for match in reference_contamination(*row, radius=64)
    }
    assert sum(similarity < 0.83 for similarity in similarities.values()) >= 390
    actual = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, enumerate(BENCHMARK_ITEMS)),
    ).collect()
    assert {match[:2] for match in actual} <= set(similarities) and len(
        actual
    ) >= 0.97 * len(similarities)


def test_keeps_clean_and_edge_case_rows(spark):
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (None, BENCHMARK_ITEMS[0]),
        (20, None),
        (21, "?!"),
        (22, "Rare short item"),
    ]
    items.append((23, "A"))
    short_items_df = decontamination.find_short_items(create_benchmark_df(spark, items))
    assert_rows(short_items_df, [(20, 0), (21, 0), (23, 1)])
    clean_rows = [
        *make_edge_case_rows(0),
        (10, f"{TEMPLATE} {generate_text(0, 40)}"),
        (11, "a rare short story"),
    ]
    contaminated_rows = [
        (20, f"{generate_text(1, 70_000)} {BENCHMARK_ITEMS[0]}"),
        *[(21, "One RARE, short item.")] * 2,
    ]
    result_df = drop_contaminated(
        create_documents_df(spark, clean_rows + contaminated_rows),
        create_benchmark_df(spark, items),
    )
    assert_rows(result_df, create_documents_df(spark, clean_rows).collect())


def test_large_benchmark_prefilters_corpus_shingles_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 100)
    candidate_counts = []
    indexed_counts = []
    keep_possible = decontamination.keep_possible

    def spy_keep_possible(shingles, known):
        candidate_counts.append(keep_possible(shingles, known).count())
        return keep_possible(shingles, known)

    def spy_within_radius(windows, items, *args):
        indexed_counts.append(items.count())
        return within_radius(windows, items, *args)

    monkeypatch.setattr(decontamination, "keep_possible", spy_keep_possible)
    monkeypatch.setattr(decontamination, "within_radius", spy_within_radius)
    benchmark_df = create_benchmark_df(
        spark, [(n, generate_text(n, 30)) for n in range(2_000)]
    )
    docs_df = create_documents_df(
        spark,
        [
            (None, generate_text(5_000, 100_000)),
            (None, generate_text(7, 50)),
            (None, "x"),
        ],
    )
    assert_rows(find_contamination(docs_df, benchmark_df), [(None, 7, 0, 0, 1.0)])
    assert candidate_counts[0] < 500 and indexed_counts == [1]


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, BENCHMARK_ITEMS[0])]), ([(1, BENCHMARK_ITEMS[0])], [])],
)
def test_empty_corpus_or_benchmark_has_no_contamination(spark, rows, items):
    assert (
        find_contamination(
            create_documents_df(spark, rows), create_benchmark_df(spark, items)
        ).count()
        == 0
    )


@pytest.mark.parametrize(("radius", "blocks"), [(19, 5), (14, 5), (3, 4)])
def test_index_finds_all_fingerprints_within_hamming_radius(spark, radius, blocks):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(30)]
    bit_flips = (
        rng.sample(range(64), rng.randint(radius - 2, radius + 1)) for _ in range(900)
    )
    windows = [rng.choice(items) ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    fingerprint_dfs = (
        spark.createDataFrame(
            [
                (passage_id, 7, to_signed_int64(value))
                for passage_id, value in enumerate(fingerprints)
            ],
            "passage long, size int, fingerprint long",
        )
        for fingerprints in (windows, items)
    )
    pairs = (
        (w, i, (windows[w] ^ items[i]).bit_count())
        for w in range(900)
        for i in range(30)
    )
    assert_rows(
        within_radius(*fingerprint_dfs, radius, blocks),
        (pair for pair in pairs if pair[2] <= radius),
    )
