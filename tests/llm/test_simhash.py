"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from clipkeep.llm.expressions import to_signed_int64
from clipkeep.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    create_documents_df,
    get_texts_by_id,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints), 2)
    return {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


@pytest.fixture(scope="module")
def rows():
    words = generate_text(0, 900).split()
    edited_texts = []
    for i in range(40):
        words[i * 20] = "changed"
        edited_texts.append(" ".join(words))
    short_texts = [
        "One",
        "oNE",
        "É",
        "é",
        "a\x0bb",
        "a  b",
        "a\N{NO-BREAK SPACE}b",
        "a b c d",
    ]
    texts = [
        *edited_texts[::-1],
        *short_texts,
        *[generate_text(1, 50)] * 30,
        *(generate_text(n, 50) for n in range(2, 20)),
    ]
    return [*enumerate(texts, -5), *make_edge_case_rows(1000)]


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark, rows):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in get_texts_by_id(rows).items()
    }
    roots = {doc_id: doc_id for doc_id in fingerprints}
    for pair in reference_near_duplicate_pairs(fingerprints, 2):
        min_root, max_root = sorted(roots[doc_id] for doc_id in pair)
        roots = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in roots.items()
        }
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in roots.items()
    )

    docs_df = create_documents_df(spark, rows)
    assert_rows(
        near_duplicate_groups(docs_df),
        ((n, to_signed_int64(fingerprints[n]), roots[n]) for n in fingerprints),
    )
    expected_rows = {row for row in docs_df.collect() if row.doc_id in roots.values()}
    assert_rows(drop_near_duplicates(docs_df), expected_rows)


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(1, 256), (2, 256), (2, 40), (5, 999)]
)
def test_finds_all_pairs_with_skewed_signature_buckets(
    spark, max_distance, bucket_rows
):
    rng = random.Random(max_distance)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (
        rng.sample(range(rng.choice([0, 32]), 64), rng.randint(0, 4))
        for _ in range(500)
    )
    fingerprints = dict(
        enumerate(
            {base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips}
        )
    )
    nodes = [(node, to_signed_int64(value)) for node, value in fingerprints.items()]
    nodes_df = spark.createDataFrame(nodes, "node long, fingerprint long")
    pairs = find_hamming_pairs(nodes_df, max_distance, bucket_rows).collect()
    assert {tuple(sorted(pair)) for pair in pairs} == reference_near_duplicate_pairs(
        fingerprints, max_distance
    )


def test_signatures_are_not_broadcast_for_small_fingerprint_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    nodes_df = spark.range(2_000).selectExpr(
        "id AS node", "xxhash64(id) AS fingerprint"
    )
    pairs_df = find_hamming_pairs(nodes_df, 2)
    assert pairs_df.collect() == []
    assert (
        "BroadcastExchange"
        not in pairs_df._jdf.queryExecution().executedPlan().toString()
    )


def test_grouping_does_not_require_broadcast(spark, configure, out_dir):
    texts = [generate_text(seed, 30) for seed in range(10)]
    create_documents_df(
        spark, [(n, texts[n % 10]) for n in range(2_000)]
    ).write.parquet(out_dir)
    configure({"spark.sql.maxBroadcastTableSize": "1"})
    fingerprints = [to_signed_int64(reference_fingerprint(text)) for text in texts]
    assert_rows(
        near_duplicate_groups(spark.read.parquet(out_dir)),
        ((n, fingerprints[n % 10], n % 10) for n in range(2_000)),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
