"""External-memory suffix array construction for a collection of strings.

Each pass inserts one more symbol of every string, right to left, into the collection's
Burrows-Wheeler transform (BWT) and updates the longest common prefix (LCP) of adjacent suffixes
(Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing
Datasets", 2012). A pass reads the previous file and writes the next sequentially, one chunk at a
time. The number of passes grows with the length of the longest string, so the method suits many
short strings. Shorter strings are added as late as possible so that fewer passes copy their rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clipkeep.session import register_pickle_by_value
from clipkeep.sources.files import resolve_filesystem

register_pickle_by_value(__name__)

CHUNK_ROWS = 65_536

# One row per suffix: the preceding symbol (0 at the start of a string), the LCP with the previous
# row, and the suffix's offset in the concatenation of the 0-terminated strings.
ROW_DTYPE = np.dtype([("symbol", "<u2"), ("common", "<u2"), ("suffix", "<u4")])

_UNBOUNDED = np.iinfo(np.uint16).max


class _InsertionBatch(NamedTuple):
    """Rows to insert in one pass, with their ascending positions and their LCP with the next row."""

    places: np.ndarray
    rows: np.ndarray
    common_below: np.ndarray


def sort_suffixes(
    strings: Sequence[np.ndarray], scratch_dir: str, chunk_rows: int = CHUNK_ROWS
) -> Iterator[np.ndarray]:
    """Yield all suffixes of ``strings``, including empty ones, as sorted chunks of ``ROW_DTYPE``.

    Symbols must be between 1 and 65,535, and each string must be shorter than 65,535 symbols. An
    LCP never extends past the end of a string, and equal suffixes are ordered by string index.
    Temporary files go in a new subdirectory of ``scratch_dir``, which is removed afterwards.
    """
    if not strings:
        return
    text = np.concatenate(
        [part for string in strings for part in (string, [0])]
    ).astype(np.uint16)
    ends = np.flatnonzero(text == 0)
    lengths = np.diff(ends, prepend=-1) - 1
    batch = _InsertionBatch(
        np.empty(0, np.int64), np.empty(0, ROW_DTYPE), np.empty(0, np.int64)
    )
    alphabet_size, size = int(text.max()) + 1, 0

    fs, parent_dir = resolve_filesystem(scratch_dir)
    work_dir = f"{parent_dir}/{uuid.uuid4().hex}"
    fs.create_dir(work_dir)
    try:
        fs.open_output_stream(f"{work_dir}/0").close()
        for symbols_left in range(lengths.max(), -1, -1):
            is_active = lengths >= symbols_left
            batch = _insert_empty_suffixes(
                batch, text, ends[is_active], lengths[is_active] == symbols_left
            )
            previous_path, size = f"{work_dir}/{size}", size + len(batch.places)
            accumulator = _RankAccumulator(alphabet_size, batch, size)
            with (
                fs.open_input_stream(previous_path) as source,
                fs.open_output_stream(f"{work_dir}/{size}") as target,
            ):
                for chunk, is_inserted in _merge_insertions(
                    source, batch, size, chunk_rows
                ):
                    accumulator.add(chunk, is_inserted)
                    target.write(chunk.view(np.uint8))
            fs.delete_file(previous_path)
            batch = accumulator.next_column(text)
        with fs.open_input_stream(f"{work_dir}/{size}") as source:
            while data := source.read(chunk_rows * ROW_DTYPE.itemsize):
                yield np.frombuffer(data, ROW_DTYPE)
    finally:
        fs.delete_dir(work_dir)


def _rows(text: np.ndarray, suffixes: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    rows = np.empty(len(suffixes), ROW_DTYPE)
    rows["symbol"], rows["common"], rows["suffix"] = text[suffixes - 1], lcp, suffixes
    return rows


def _insert_empty_suffixes(
    batch: _InsertionBatch, text: np.ndarray, ends: np.ndarray, is_new: np.ndarray
) -> _InsertionBatch:
    """Shift the batch past the empty suffixes at ``ends``, which sort first, and add the new ones."""
    positions = np.flatnonzero(is_new)
    zero_lcp = np.zeros_like(positions)
    new_rows = _rows(text, ends[positions], zero_lcp)
    rows = np.append(new_rows.view(np.uint64), batch.rows.view(np.uint64))
    lcp_below = np.append(zero_lcp, batch.common_below)
    return _InsertionBatch(
        np.append(positions, batch.places + len(ends)), rows.view(ROW_DTYPE), lcp_below
    )


def _merge_insertions(
    source: pa.NativeFile, batch: _InsertionBatch, size: int, chunk_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge ``batch`` into the rows of ``source``, yielding each chunk and its inserted-row mask."""
    for start in range(0, size, chunk_rows):
        end = min(start + chunk_rows, size)
        batch_slice = slice(*batch.places.searchsorted([start, end]))
        is_inserted = np.zeros(end - start, bool)
        is_inserted[batch.places[batch_slice] - start] = True
        existing_count = len(is_inserted) - (batch_slice.stop - batch_slice.start)
        # Copying rows as plain uint64 values is several times faster.
        packed_rows = np.empty(len(is_inserted), np.uint64)
        packed_rows[~is_inserted] = np.frombuffer(
            source.read(existing_count * ROW_DTYPE.itemsize), np.uint64
        )
        packed_rows[batch.places[batch_slice] - start] = batch.rows[batch_slice].view(
            np.uint64
        )
        chunk = packed_rows.view(ROW_DTYPE)
        predecessors = slice(*batch.places.searchsorted([start - 1, end - 1]))
        chunk["common"][batch.places[predecessors] + 1 - start] = batch.common_below[
            predecessors
        ]
        yield chunk, is_inserted


class _RankAccumulator:
    """Accumulates each inserted row's rank and LCP values for the next pass as a file is written.

    By the LF mapping, a suffix extended by its preceding symbol has the same rank among suffixes
    starting with that symbol as its row has among rows with that symbol. Its new neighbours are the
    extensions of the nearest such rows, and its LCP with each is one plus the minimum LCP between
    the two rows.
    """

    def __init__(self, alphabet_size: int, batch: _InsertionBatch, size: int) -> None:
        self._column = batch
        self._done, self._seen, self._size = 0, 0, size
        self._ranks, self._above, self._below = np.zeros(
            (3, len(batch.places)), np.int64
        )
        # Per symbol: the row count so far, the minimum LCP since its last row, and that row's
        # index in the batch if it was inserted in this pass.
        self._counts = np.zeros(alphabet_size, np.int64)
        self._least_since = np.full(alphabet_size, _UNBOUNDED, np.int64)
        self._waiting = np.full(alphabet_size, -1)

    def add(self, chunk: np.ndarray, is_inserted: np.ndarray) -> None:
        symbols = chunk["symbol"].copy()
        lcp = np.append(chunk["common"], np.uint16(_UNBOUNDED))
        by_symbol = symbols.argsort(kind="stable")
        counts = np.bincount(symbols, minlength=len(self._counts))
        bounds = np.append(0, counts.cumsum())
        present_symbols = np.flatnonzero(counts)

        # Extended LCP between each symbol's last row in earlier chunks and its first in this one.
        boundary_lcp = np.zeros_like(self._counts)
        if self._seen:
            leading_min = _prefix_min(lcp, by_symbol[bounds[present_symbols]] + 1)
            boundary_lcp[present_symbols] = (
                np.minimum(self._least_since[present_symbols], leading_min) + 1
            )
            boundary_lcp[self._counts == 0] = 0
            pending_symbols = present_symbols[self._waiting[present_symbols] >= 0]
            self._below[self._waiting[pending_symbols]] = boundary_lcp[pending_symbols]

        slots = np.flatnonzero(is_inserted.take(by_symbol))
        slots = slots[by_symbol[slots].argsort()]
        rows = by_symbol[slots]
        row_symbols = symbols[rows].astype(np.int64)
        is_first = slots == bounds[row_symbols]
        is_last = slots + 1 == bounds[row_symbols + 1]
        prev_rows = by_symbol[slots - ~is_first]
        next_rows = by_symbol[slots + ~is_last]
        batch_indices = np.arange(self._done, self._done + len(rows))
        self._ranks[batch_indices] = (
            self._counts[row_symbols] + slots - bounds[row_symbols]
        )
        self._above[batch_indices] = np.where(
            is_first, boundary_lcp[row_symbols], _range_min(lcp, prev_rows, rows) + 1
        )
        self._below[batch_indices] = np.where(
            is_last, 0, _range_min(lcp, rows, next_rows) + 1
        )

        self._done += len(rows)
        self._seen += len(chunk)
        self._counts += counts
        if self._seen < self._size:
            last_rows = by_symbol[bounds[present_symbols + 1] - 1]
            self._least_since = np.minimum(self._least_since, lcp.min())
            self._least_since[present_symbols] = _suffix_min(lcp, last_rows + 1)
            self._waiting[present_symbols] = -1
            self._waiting[row_symbols[is_last]] = batch_indices[is_last]

    def next_column(self, text: np.ndarray) -> _InsertionBatch:
        """Return the extended suffixes, with their positions among the non-empty suffixes."""
        symbols = self._column.rows["symbol"]
        bucket_starts = self._counts.cumsum() - self._counts - self._counts[0]
        positions = bucket_starts[symbols] + self._ranks
        unfinished = np.flatnonzero(symbols)
        order = unfinished[positions[unfinished].argsort()]
        suffixes = self._column.rows["suffix"][order].astype(np.int64) - 1
        return _InsertionBatch(
            positions[order],
            _rows(text, suffixes, self._above[order]),
            self._below[order],
        )


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values`` over each range ``(start, end]``, given ascending ranges.

    ``reduceat`` also reduces the gap between the end of one range and the start of the next.
    Processing the ranges in reverse order makes those gaps empty.
    """
    edges = np.column_stack([starts, ends])[::-1].ravel() + 1
    return np.minimum.reduceat(values, edges)[::2][::-1].astype(np.int64)


def _prefix_min(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values[:end]`` for each end. Ends must be distinct and positive."""
    edges = np.sort(ends)
    segment_mins = np.minimum.reduceat(values, np.append(0, edges))
    return np.minimum.accumulate(segment_mins)[edges.searchsorted(ends)]


def _suffix_min(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values[start:]`` for each start. Starts must be distinct."""
    edges = np.sort(starts)
    segment_mins = np.minimum.reduceat(values, edges)
    return np.minimum.accumulate(segment_mins[::-1])[::-1][edges.searchsorted(starts)]
