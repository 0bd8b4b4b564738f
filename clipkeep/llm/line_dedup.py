"""Deduplicate lines across documents, such as menus and licence notices.

Lines are counted by their 128-bit hash. Distinct hashes that occur in more than one document are
partitioned into shards. In each shard, a minimal perfect hash indexes three flat arrays: a
fingerprint that rejects unindexed lines, the document count, and the smallest document id (the
owner). Documents then probe these arrays, so line text is never shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipkeep.llm.expressions import bind
from clipkeep.llm.frames import deduplicate_by_key, scratch_folder, materialize
from clipkeep.llm.perfect_hash import PerfectHash
from clipkeep.llm.tasks import ensure_batch_limit, read_parquet_batches
from clipkeep.session import (
    checkpoint,
    resolve_output_folder,
    register_pickle_by_value,
    get_parallelism,
)
from clipkeep.sources.paths import SharedPath

register_pickle_by_value(__name__)

KEYS_PER_SHARD = 500_000
# Up to this many keys (about 20 bytes each), a task keeps every shard of the index in memory.
RESIDENT_KEYS = 4_000_000

# The arrays of a shard, each serialized as a single binary value.
_ARRAY_DTYPES = {
    "level_words": "<i8",
    "words": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "owners": "<i8",
}
_MAX_COUNT = 2**32 - 1
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

Probe = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LineIndex:
    """An index of ``key_count`` duplicate lines, stored in ``shards`` partitions under ``path``."""

    path: str
    shards: int
    key_count: int
    min_chars: int

    def open(self, max_cached_shards: int) -> Probe:
        """Return a task-side lookup from line hashes to counts (0 if not duplicated) and owners."""
        load_shard = lru_cache(max_cached_shards)(self._load)

        def probe(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            counts, owners = np.zeros((2, len(keys)), np.int64)
            shard_ids = keys[:, 0].astype(np.int64) % self.shards
            for shard_id in np.unique(shard_ids).tolist():
                if shard := load_shard(shard_id):
                    rows = np.flatnonzero(shard_ids == shard_id)
                    slots = shard["hash"].slots(keys[rows])
                    is_match = (slots >= 0) & (
                        shard["fingerprints"][slots] == keys[rows, 1]
                    )
                    rows, slots = rows[is_match], slots[is_match]
                    counts[rows], owners[rows] = (
                        shard["counts"][slots],
                        shard["owners"][slots],
                    )
            return counts, owners

        return probe

    def _load(self, number: int) -> dict | None:
        for batch in read_parquet_batches(f"{self.path}/shard={number}"):
            (row,) = batch.to_pylist()
            arrays = {
                name: np.frombuffer(row[name], dtype)
                for name, dtype in _ARRAY_DTYPES.items()
            }
            return arrays | {
                "hash": PerfectHash(arrays["level_words"], arrays["words"])
            }
        return None


def build_line_index(
    docs: DataFrame,
    min_chars: int = 10,
    path: str | None = None,
    shard_keys: int = KEYS_PER_SHARD,
) -> LineIndex:
    """Index the lines that occur in at least two documents, in the new shared folder ``path``.

    Texts are split on LF. Lines are normalized by trimming ASCII whitespace and lowercasing A-Z,
    and are ignored if fewer than ``min_chars`` code points remain. Input rows are handled as in
    ``drop_shared_lines``.
    """
    return _build_index(_prepare_texts(docs), min_chars, path, shard_keys)


def drop_shared_lines(
    docs: DataFrame,
    min_chars: int = 10,
    min_docs: int = 2,
    index: LineIndex | None = None,
) -> DataFrame:
    """Remove lines that are duplicated across documents.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``, the remaining lines joined by LF.

    A line found in at least ``min_docs`` documents is kept only in the one with the smallest id,
    which retains every occurrence. A prebuilt ``index`` works with any ``min_docs`` and overrides
    ``min_chars``. Small indexes are probed map-side; for larger ones, line hashes are shuffled.

    A null or empty text counts as one empty line, texts are never truncated, and empty input gives
    empty output. Rows with a null id are dropped. Duplicate ids are resolved first by keeping the
    smallest text, so a document never matches itself. Other columns are ignored.
    """
    if not 2 <= min_docs <= _MAX_COUNT:
        raise ValueError(f"min_docs must be from 2 to {_MAX_COUNT}, not {min_docs}")
    texts = _prepare_texts(docs)
    index = index or _build_index(texts, min_chars, None, KEYS_PER_SHARD)
    probe_fn = _probe_map_side if index.key_count <= RESIDENT_KEYS else _probe_by_shard
    return probe_fn(texts, index, min_docs).withColumn(
        "kept", F.col("kept").cast("string")
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    ensure_batch_limit(docs.sparkSession)
    normalized_df = docs.select(
        F.col("doc_id").cast("bigint"), F.nvl("text", F.lit("")).alias("text")
    )
    return deduplicate_by_key(normalized_df, "doc_id", "text").select(
        "doc_id", F.col("text").cast("binary")
    )


def _build_index(
    texts: DataFrame, min_chars: int, path: str | None, shard_keys: int
) -> LineIndex:
    spark = texts.sparkSession
    folder = SharedPath(spark, resolve_output_folder(spark, path)).uri
    line_counts = (
        _line_hashes(texts, min_chars)
        .where("is_first")
        .groupBy("high", "low")
        .agg(F.count("*").alias("count"), F.min("doc_id").alias("owner"))
    )
    with scratch_folder(spark) as scratch:
        duplicate_lines = materialize(line_counts.where(F.col("count") > 1), scratch)
        key_count = duplicate_lines.count()
        shard_count = key_count // shard_keys + 1
        shards_df = (
            duplicate_lines.withColumn("shard", F.pmod("high", F.lit(shard_count)))
            .groupBy("shard")
            .applyInArrow(
                _build_shard,
                ", ".join(["shard bigint", *(f"{n} binary" for n in _ARRAY_DTYPES)]),
            )
        )
        shards_df.write.partitionBy("shard").parquet(folder)
    return LineIndex(folder, shard_count, key_count, min_chars)


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _extract_hash_keys(lines)
    perfect_hash = PerfectHash.build(keys)
    slot_order = perfect_hash.slots(keys).argsort()
    arrays = {
        "level_words": perfect_hash.level_words,
        "words": perfect_hash.words,
        "fingerprints": keys[slot_order, 1],
        "counts": lines["count"].to_numpy()[slot_order].clip(max=_MAX_COUNT),
        "owners": lines["owner"].to_numpy()[slot_order],
    }
    serialized = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.table({"shard": lines["shard"][:1], **serialized})


def _probe_map_side(texts: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    def drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe = index.open(index.shards)
        for batch in batches:
            lines = [text.split(b"\n") for text in batch["text"].to_pylist()]
            rows, line_nos, _, keys = _hash_lines(lines, index.min_chars)
            counts, owners = probe(keys)
            drop_mask = (counts >= min_docs) & (
                owners != batch["doc_id"].to_numpy()[rows]
            )
            keep_masks = [[True] * len(doc_lines) for doc_lines in lines]
            for row, line_no in zip(
                rows[drop_mask].tolist(), line_nos[drop_mask].tolist()
            ):
                keep_masks[row][line_no] = False
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_lines": pa.array(map(len, lines), pa.int64()),
                    "n_dropped": np.bincount(rows[drop_mask], minlength=len(lines)),
                    "kept": pa.array(
                        map(b"\n".join, map(compress, lines, keep_masks)), pa.binary()
                    ),
                }
            )

    return texts.mapInArrow(
        drop_lines, "doc_id bigint, n_lines bigint, n_dropped bigint, kept binary"
    )


def _probe_by_shard(texts: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    """Probe a large index by range-partitioning line hashes on shard and document id.

    Each task loads only a few shards, and a hot line is spread over many tasks to avoid skew.
    """

    def find_dropped_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        probe = index.open(1)
        for batch in batches:
            counts, owners = probe(_extract_hash_keys(batch))
            drop_mask = (counts >= min_docs) & (owners != batch["doc_id"].to_numpy())
            yield batch.select(["doc_id", "line_no"]).filter(drop_mask)

    shard = F.pmod("high", F.lit(index.shards))
    with scratch_folder(texts.sparkSession) as scratch:
        dropped_df = checkpoint(
            materialize(_line_hashes(texts, index.min_chars), scratch)
            .repartitionByRange(get_parallelism(texts.sparkSession), shard, "doc_id")
            .sortWithinPartitions(shard)
            .mapInArrow(find_dropped_lines, "doc_id bigint, line_no int")
            .groupBy("doc_id")
            .agg(F.collect_list("line_no").alias("line_nos"))
        )
    lines = F.split(F.col("text").cast("string"), "\n")
    dropped_line_nos = F.nvl("line_nos", F.array())
    kept_lines = bind(
        lines,
        lambda doc_lines: F.transform(
            F.array_except(
                F.sequence(F.lit(0), F.size(doc_lines) - 1), dropped_line_nos
            ),
            lambda i: doc_lines[i],
        ),
    )
    return texts.join(dropped_df.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id",
        F.size(lines).cast("bigint").alias("n_lines"),
        F.size(dropped_line_nos).cast("bigint").alias("n_dropped"),
        F.array_join(kept_lines, "\n").alias("kept"),
    )


def _line_hashes(texts: DataFrame, min_chars: int) -> DataFrame:
    schema = "doc_id bigint, line_no int, is_first boolean, high bigint, low bigint"
    return texts.mapInArrow(partial(_hash_batches, min_chars), schema)


def _hash_batches(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [text.split(b"\n") for text in batch["text"].to_pylist()]
        rows, line_nos, is_first, keys = _hash_lines(lines, min_chars)
        high, low = keys.T.astype(np.int64, order="C")
        columns = [
            batch["doc_id"].take(rows),
            line_nos,
            is_first.astype(bool),
            high,
            low,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "line_no", "is_first", "high", "low"]
        )


def _hash_lines(texts: list[list[bytes]], min_chars: int) -> tuple[np.ndarray, ...]:
    """Hash each line that has at least ``min_chars`` code points after trimming.

    Returns arrays of row indices, line numbers, first-occurrence flags (per text) and hashes.
    """
    line_metadata, digests = [], []
    for row, lines in enumerate(texts):
        first_line_nos: dict[bytes, int] = {}
        for line_no, line in enumerate(lines):
            stripped = line.strip()
            if (
                len(stripped[: 4 * min_chars].translate(None, _CONTINUATION_BYTES))
                >= min_chars
            ):
                digests.append(xxhash.xxh3_128_digest(stripped.lower()))
                line_metadata += (
                    row,
                    line_no,
                    first_line_nos.setdefault(digests[-1], line_no) == line_no,
                )
    keys = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return *np.array(line_metadata, np.int32).reshape(-1, 3).T.copy(), keys


def _extract_hash_keys(lines: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).astype(
        np.uint64
    )
