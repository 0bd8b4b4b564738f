"""Exact substring deduplication: find and remove long repeated byte or word sequences in a corpus.

A suffix array of the whole corpus is too large for one task, and building it column by column would
take one pass per byte of the longest text. Texts are therefore split into short overlapping pieces
that can be indexed independently without missing a match (see ``repeat_pieces``). Identical pieces
are counted and deduplicated first, and a piece with a unique core cannot contain a repeat. Where
distinct pieces share a core, tasks build their suffix array and derive the repeats from its longest
common prefixes (LCP).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipkeep.functions.batches import iter_rows
from clipkeep.llm.expressions import bind
from clipkeep.llm.frames import deduplicate_by_key, scratch_folder, materialize
from clipkeep.llm.repeat_pieces import ByteWindows, Chunker, Windows, WordWindows
from clipkeep.llm.tasks import batch_by_size
from clipkeep.operators.joins import find_large_groups, lookup_join
from clipkeep.session import checkpoint, register_pickle_by_value, get_parallelism

register_pickle_by_value(__name__)

# Maximum number of distinct pieces that one core may contribute to a suffix array.
PIECES_PER_INDEX = 4_096
# A core is also capped at one task's even share of all pieces, or at this value if it is larger.
_MAX_PIECES_PER_CORE = 64

# Maximum of window length minus core length. Larger values give fewer pieces but more passes each.
_MAX_FLANK = 128
# Short texts are split in batches, which avoids most NumPy calls.
_BYTES_PER_CUT = 50_000
_PIECES_PER_BATCH = 100_000
_PIECE_KEY = ["core", "digest"]


def find_repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents with a repeat of at least ``min_bytes``.

    A span (zero-based ``start``, exclusive ``end``, in UTF-8 bytes) is a maximal byte range covered
    by such repeats. A substring is repeated if it occurs at two positions, in the same or different
    documents, overlapping or not; every occurrence is reported. IDs must be unique and non-null.
    Pieces are treated as identical if two 64-bit hashes match; all other comparisons use raw bytes.
    """
    return _find_spans(docs, ByteWindows(min_bytes, min(_MAX_FLANK, min_bytes // 3)))


def find_repeated_passages(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Like ``find_repeated_spans``, but match runs of ``min_words`` words, ignoring whitespace.

    This also finds passages that were re-wrapped, or whose words are too short to fill a byte
    window. Spans start and end on word boundaries. Input rows are handled as in
    ``remove_repeats``; null or blank text has no words.
    """
    deduped = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    return _find_spans(deduped, WordWindows(min_words, min(_MAX_FLANK, min_words // 2)))


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove repeated spans and return ``doc_id``, ``n_bytes``, ``spans`` and the ``kept`` bytes.

    ``spans`` comes from ``find_repeated_spans``. ``kept`` is binary because a span may end inside a
    multi-byte character. Null text is treated as empty, and texts are never truncated. Rows with a
    null ID are dropped. Rows sharing an ID are deduplicated to the minimum text, so they do not
    count as repeats of each other. Other columns are ignored, and empty input gives empty output.
    """
    deduped = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    spans = find_repeated_spans(deduped, min_bytes).hint("shuffle_hash")
    return deduped.join(spans, "doc_id", "left").select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(
            bind(text, lambda data: _remove_spans(data, F.col("spans"))), text
        ).alias("kept"),
    )


def _find_spans(docs: DataFrame, windows: Windows) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("bytes")
    )
    with scratch_folder(docs.sparkSession) as folder:
        spans = materialize(
            _merge_intervals(_find_repeat_intervals(texts, windows, folder)), folder
        )
        return checkpoint(spans.toDF("doc_id", "spans"))


def _find_repeat_intervals(
    texts: DataFrame, windows: Windows, folder: str
) -> DataFrame:
    """Return possibly overlapping intervals (``id``, ``start``, ``end``) covering all repeats."""
    pieces = materialize(_split_into_pieces(texts, windows), folder)
    cores = (
        pieces.groupBy("core")
        .agg(
            F.count("*").alias("uses"),
            (F.min("digest") != F.max("digest")).alias("varies"),
        )
        .where(F.col("uses") > 1)
    )
    candidates = materialize(
        pieces.join(materialize(cores.drop("uses"), folder), "core"), folder
    )

    start = F.col("start")
    full_matches = candidates.where("NOT varies").select(
        "id", start, (start + F.col("length")).alias("end")
    )
    if not windows.flank:
        return full_matches

    # Duplicate pieces have identical bytes, so any one of them can be the representative.
    first_aggs = (
        F.first(name).alias(name) for name in ("id", "start", "length", "core_offset")
    )
    variants = (
        candidates.where("varies")
        .groupBy(_PIECE_KEY)
        .agg(F.count("*").alias("copies"), *first_aggs)
    )
    variants = materialize(_with_piece_bytes(variants, texts), folder)
    duplicates = variants.where(F.col("copies") > 1).select(
        *_PIECE_KEY, F.lit(0), F.octet_length("bytes")
    )
    runs = _find_shared_runs(variants, windows, folder).union(duplicates)

    variant_matches = lookup_join(
        candidates.where("varies"), runs.toDF(*_PIECE_KEY, "low", "high"), _PIECE_KEY
    )
    return full_matches.union(
        variant_matches.select("id", start + F.col("low"), start + F.col("high"))
    )


def _find_shared_runs(variants: DataFrame, windows: Windows, folder: str) -> DataFrame:
    """Find the runs that each distinct piece shares with another piece.

    Pieces of skewed cores (those with too many pieces) are split again using longer cores. The
    recursion ends at the latest when a core spans a whole window and so has a single variant.
    """
    task_limit = max(
        variants.count() // get_parallelism(variants.sparkSession), _MAX_PIECES_PER_CORE
    )
    skewed = find_large_groups(
        variants, ["core"], min(task_limit, _piece_batch_size(windows))
    )
    if skewed is None:
        return _find_runs_by_suffix_array(variants, windows, folder)
    skewed_pieces = skewed.inside(variants).select(
        F.struct(*_PIECE_KEY).alias("id"), "bytes"
    )
    refined_windows = replace(windows, flank=windows.flank // 16)
    return _find_runs_by_suffix_array(skewed.outside(variants), windows, folder).union(
        _find_repeat_intervals(skewed_pieces, refined_windows, folder).select(
            "id.*", "start", "end"
        )
    )


def _piece_batch_size(windows: Windows) -> int:
    """Return the target pieces per batch, allowing for the last core to double the batch size."""
    return min(PIECES_PER_INDEX, windows.capacity() // 2)


def _split_into_pieces(texts: DataFrame, windows: Windows) -> DataFrame:
    columns = ["start", "length", "core_offset", *_PIECE_KEY]

    def iter_matrices(chunker: Chunker, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        row_offset = 0
        for text_batch in batch_by_size(
            batch["bytes"].to_pylist(), len, _BYTES_PER_CUT
        ):
            for matrix in windows.pieces(chunker, text_batch):
                matrix[0] += row_offset
                yield matrix
            row_offset += len(text_batch)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunker = Chunker(windows.size, windows.core)
        for batch in batches:
            matrices = iter_matrices(chunker, batch)
            for matrix_batch in batch_by_size(
                matrices, lambda matrix: matrix.shape[1], _PIECES_PER_BATCH
            ):
                row_indices, *fields = np.hstack(matrix_batch)
                yield pa.record_batch(
                    [batch["id"].take(row_indices), *fields], names=["id", *columns]
                )

    schema = ", ".join(
        [f"id {dict(texts.dtypes)['id']}", *(f"{name} bigint" for name in columns)]
    )
    return texts.where(F.octet_length("bytes") >= windows.size).mapInArrow(
        split_partition, schema
    )


def _with_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    piece_bytes = F.substring(
        "bytes", F.col("start").cast("int") + 1, F.col("length").cast("int")
    )
    joined = texts.join(pieces.hint("shuffle_hash"), "id")
    return joined.select(
        *_PIECE_KEY, "copies", "core_offset", piece_bytes.alias("bytes")
    )


def _find_runs_by_suffix_array(
    variants: DataFrame, windows: Windows, folder: str
) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = (
            list(group) for _, group in groupby(iter_rows(batches), itemgetter(0))
        )
        for group_batch in batch_by_size(groups, len, _piece_batch_size(windows)):
            cores, digests, offsets, pieces = zip(
                *(piece for group in group_batch for piece in group)
            )
            piece_ids, starts, ends = windows.repeated_runs(pieces, offsets, folder)
            columns = [
                np.take(cores, piece_ids),
                np.take(digests, piece_ids),
                starts,
                ends,
            ]
            yield pa.record_batch(columns, names=[*_PIECE_KEY, "start", "end"])

    return (
        variants.select(*_PIECE_KEY, "core_offset", "bytes")
        .repartitionByRange(get_parallelism(variants.sparkSession), "core")
        .sortWithinPartitions("core")
        .mapInArrow(
            index_partition, "core bigint, digest bigint, start bigint, end bigint"
        )
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into a sorted ``spans`` array per ``id``."""
    id_window = Window.partitionBy("id").orderBy("start")
    prev_max_end = F.max("end").over(
        id_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("opens", F.col("start") > prev_max_end)
    running_window = id_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        flagged.withColumn("span_no", F.count_if("opens").over(running_window))
        .groupBy("id", "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside the sorted ``spans``, or null if ``spans`` is null."""
    starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
    ends = F.array_append(spans["start"].cast("array<int>"), F.octet_length(text))
    parts = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.array_join(parts.cast("array<string>"), "").cast("binary")
