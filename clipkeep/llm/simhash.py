"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Two fingerprints within distance d differ by at most one bit in at least one of d // 2 + 1 segments.
Each segment is therefore indexed unchanged and once with each bit as a wildcard, and only
fingerprints that share one of these signatures are compared.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipkeep.llm.expressions import bind, bit_ranges, nested_literal, to_signed_int64
from clipkeep.llm.frames import deduplicate_by_key, anti_join_ids
from clipkeep.llm.tasks import map_texts
from clipkeep.operators.graphs import connected_groups
from clipkeep.operators.joins import find_large_groups, lookup_join
from clipkeep.session import checkpoint, register_pickle_by_value, get_parallelism

register_pickle_by_value(__name__)

# Maximum number of comparisons per fingerprint within one signature bucket.
MAX_BUCKET_ROWS = 256

_SEED = 42
_SHINGLES_PER_BATCH = 65_536
_BUCKET_KEY = ["mask", "signature"]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes. Words are split on ASCII whitespace,
    and only A-Z are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle. Null or blank text has fingerprint zero.
    """

    def fingerprint_batch(texts: list[bytes | None]) -> list[int]:
        return [_simhash(text or b"", shingle_words) for text in texts]

    return map_texts(fingerprint_batch, text.cast("binary"), pa.int64())


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum ID in the connected component. Fingerprints are deduplicated
    before comparison, so exact duplicates never generate pairs. Null and blank texts form one
    group. Rows with a null ID are dropped, and rows sharing an ID are deduplicated to the minimum
    text. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    return _compute_groups(
        deduplicate_by_key(docs, "doc_id", "text"), shingle_words, max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum ID in each of the ``near_duplicate_groups``, with all columns."""
    deduped = deduplicate_by_key(docs, "doc_id", "text")
    groups = _compute_groups(deduped, shingle_words, max_distance)
    return anti_join_ids(
        deduped, groups.where("doc_id != component_id").select("doc_id")
    )


def find_hamming_pairs(
    nodes: DataFrame, max_distance: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return (``node``, ``other``) pairs whose ``fingerprint`` differs by 1 to ``max_distance`` bits.

    A pair may appear more than once and in either order.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}")
    sides = (
        _generate_signatures(nodes, max_distance, wildcard_is_set)
        for wildcard_is_set in (False, True)
    )
    # A bucket can only be split while it has more than max_distance unmasked bits.
    return _join_buckets(
        *sides, max_distance, max(bucket_rows, 2 ** min(max_distance, 62))
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), "big", signed=True
    )


def _compute_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = checkpoint(
        docs.select(
            "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_groups(find_hamming_pairs(nodes, max_distance))
    # Force sort-merge joins, as these tables all grow with the corpus. Spark estimates their size
    # from the compressed source files and would collect millions of rows on the driver to broadcast.
    components = nodes.join(roots.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    grouped = lookup_join(fingerprints, components.hint("merge"), ["fingerprint"])
    return grouped.select("doc_id", "fingerprint", "component_id")


def _generate_signatures(
    nodes: DataFrame, max_distance: int, wildcard_is_set: bool
) -> DataFrame:
    """Emit each full segment, plus the variants whose wildcard bit matches ``wildcard_is_set``.

    When two segments differ in one bit, that bit is clear on one side of the join and set on the
    other. Each side therefore needs only half of the variants, and equal segments match only once.
    """
    variants = [
        {
            "mask": to_signed_int64(sum(1 << bit for bit in segment) & ~wildcard),
            "wildcard": to_signed_int64(wildcard),
        }
        for segment in bit_ranges(max_distance // 2 + 1)
        for wildcard in (0, *(1 << bit for bit in segment))
    ]
    exploded = nodes.repartition(get_parallelism(nodes.sparkSession), "node").select(
        "node",
        "fingerprint",
        F.inline(
            nested_literal(variants, "array<struct<mask: bigint, wildcard: bigint>>")
        ),
    )
    wildcard_bit = F.col("fingerprint").bitwiseAND(F.col("wildcard"))
    return _with_signature(
        exploded.where(wildcard_bit == (F.col("wildcard") if wildcard_is_set else 0))
    )


def _with_signature(masked: DataFrame) -> DataFrame:
    signature = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return masked.select("node", "fingerprint", "mask", signature.alias("signature"))


def _join_buckets(
    left: DataFrame, right: DataFrame, max_distance: int, limit: int
) -> DataFrame:
    """Find pairs within each bucket, recursively splitting buckets with over ``limit`` left rows."""
    skewed = find_large_groups(left, _BUCKET_KEY, limit)
    renamed_right = right.withColumnsRenamed(
        {"node": "other", "fingerprint": "other_fingerprint"}
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_fingerprint")))
    # Force a sort-merge join: Spark assumes one signature per fingerprint and would broadcast them.
    pairs = (skewed.outside(left) if skewed else left).join(
        renamed_right.hint("merge"), _BUCKET_KEY
    )
    edges = pairs.where(distance.between(1, max_distance)).select("node", "other")
    if skewed is None:
        return edges
    split_sides = (
        _split_buckets(skewed.inside(side), max_distance) for side in (left, right)
    )
    return edges.union(_join_buckets(*split_sides, max_distance, limit))


def _split_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    """Split buckets by assigning the unmasked bits round-robin to ``max_distance + 1`` parts.

    By the pigeonhole principle, every pair within ``max_distance`` agrees on at least one part.
    """
    num_parts = max_distance + 1
    bits = nested_literal(
        [to_signed_int64(1 << bit) for bit in range(64)], "array<bigint>"
    )

    def extend_mask(free_bits: Column, part: int) -> Column:
        part_bits = F.filter(free_bits, lambda _, i: i % num_parts == part)
        return F.aggregate(
            part_bits, F.col("mask"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    masks = bind(
        F.filter(bits, lambda bit: F.col("mask").bitwiseAND(bit) == 0),
        lambda free_bits: F.array(
            *(extend_mask(free_bits, part) for part in range(num_parts))
        ),
    )
    exploded = entries.select("node", "fingerprint", F.explode(masks).alias("mask"))
    return checkpoint(_with_signature(exploded).distinct())
