"""Split texts into content-defined pieces and find repeated windows with a suffix array.

A text is a sequence of symbols, either bytes or words. A window's *core* is its minimizer: the
fixed-length substring with the smallest hash. Identical windows therefore have identical cores
regardless of position. A *piece* is the range of text covered by consecutive windows that share a
core. Every window belongs to exactly one piece, and only pieces with the same core need to be
indexed together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

from clipkeep.llm.bwt import sort_suffixes
from clipkeep.llm.tasks import splitmix64
from clipkeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_WINDOW = 16_384

# Long texts are hashed in overlapping chunks, sized so that a position fits in 16 bits.
_CHUNK_SIZE = 2**16
_HASH_BASE = 0x9E3779B1
_FIRST_CORE_SYMBOL, _LAST_SYMBOL = 257, 2**16 - 1
_WORD_BYTE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))

# Piece index, start and end of each run of repeated windows.
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


class Chunker:
    """Splits strings into pieces, using windows of ``window`` symbols and cores of ``core``."""

    def __init__(self, window: int, core: int) -> None:
        self._window, self._core = window, core
        self._places = np.arange(_CHUNK_SIZE, dtype=np.uint32)
        self._powers, self._inverse_powers = (
            np.full(_CHUNK_SIZE + 1, base, np.uint32).cumprod(dtype=np.uint32)
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**32))
        )

    def cut(self, symbols: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Split the strings delimited by consecutive ``bounds`` in ``symbols`` into pieces.

        Yields matrices with one column per piece. The rows are the string index, start offset in
        ``symbols``, length, core offset, core hash and piece digest.
        """
        digest = xxhash.xxh3_64_digest
        step = _CHUNK_SIZE - self._window + 1
        stops = np.maximum(bounds[1:] - (self._window - 1), bounds[:-1])
        for offset in range(0, len(symbols) - self._window + 1, step):
            chunk = symbols[offset : offset + _CHUNK_SIZE]
            minimizers = self._core_places(chunk)
            is_edge = np.concatenate(
                [[True], minimizers[1:] != minimizers[:-1], [True]]
            )
            is_edge[(np.append(bounds, stops) - offset).clip(0, len(minimizers))] = True
            edges = np.flatnonzero(is_edge)
            string_ids = bounds.searchsorted(edges[:-1] + offset, side="right") - 1
            in_bounds = np.flatnonzero(edges[:-1] + offset < stops[string_ids])
            starts = edges[in_bounds]
            ends = edges[in_bounds + 1] + (self._window - 1)
            core_starts, data = minimizers[starts].astype(np.int64), chunk.tobytes()
            ranges = (
                np.concatenate([core_starts, starts, core_starts + self._core, ends])
                * chunk.itemsize
            )
            hashes = [
                digest(data[start:end])
                for start, end in zip(*ranges.reshape(2, -1).tolist())
            ]
            keys = np.frombuffer(b"".join(hashes), "<i8").reshape(2, -1)
            positions = starts + offset, ends - starts, core_starts - starts
            yield np.array([string_ids[in_bounds], *positions, *keys])

    def _core_places(self, symbols: np.ndarray) -> np.ndarray:
        """Return each window's core position: its minimum rolling hash, leftmost on ties."""
        sums = np.zeros(len(symbols) + 1, np.uint32)
        terms = symbols.astype(np.uint32) * self._inverse_powers[: len(symbols)]
        terms.cumsum(out=sums[1:], dtype=np.uint32)
        hashes = (sums[self._core :] - sums[: -self._core]) * self._powers[
            self._core : len(sums)
        ]
        minima = hashes & 0xFFFF0000 | self._places[: len(hashes)]
        width = 1
        num_candidates = self._window - self._core + 1
        while step := min(width, num_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima & 0xFFFF


@dataclass(frozen=True)
class _BaseWindows:
    """Windows of ``size`` symbols, with cores of ``size - flank`` symbols."""

    size: int
    flank: int

    def __post_init__(self) -> None:
        if not 1 <= self.size <= MAX_WINDOW:
            raise ValueError(
                f"a repeat must be from 1 to {MAX_WINDOW} long, not {self.size}"
            )

    @property
    def core(self) -> int:
        return self.size - self.flank


class ByteWindows(_BaseWindows):
    """Sliding windows over bytes."""

    def capacity(self) -> int:
        """Return the number of pieces guaranteed to fit in one suffix array's alphabet."""
        return _LAST_SYMBOL - _FIRST_CORE_SYMBOL

    def pieces(self, chunker: Chunker, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the :meth:`Chunker.cut` matrices, with start offsets relative to each text."""
        bounds = np.cumsum([0, *map(len, texts)])
        for matrix in chunker.cut(np.frombuffer(b"".join(texts), np.uint8), bounds):
            matrix[1] -= bounds[matrix[0]]
            yield matrix

    def repeated_runs(
        self, pieces: Sequence[bytes], offsets: Sequence[int], folder: str
    ) -> Runs:
        """Find runs of repeated windows in ``pieces``, whose cores start at ``offsets``.

        Each distinct core is encoded as a single symbol, which avoids passes over bytes that are
        already known to be equal.
        """
        symbols: dict[bytes, int] = {}
        strings = []
        for piece, start in zip(pieces, offsets):
            end = start + self.core
            string = np.frombuffer(
                piece[: start + 1] + piece[end:], np.uint8
            ) + np.uint16(1)
            string[start] = symbols.setdefault(
                piece[start:end], _FIRST_CORE_SYMBOL + len(symbols)
            )
            strings.append(string)
        piece_ids, starts, last_starts = _find_repeated_runs(
            strings, self.flank + 1, folder
        )
        return piece_ids, starts, last_starts + self.size


class WordWindows(_BaseWindows):
    """Sliding windows over words, ignoring differences in ASCII whitespace."""

    def capacity(self) -> int:
        """Return the number of pieces guaranteed to fit in one suffix array's alphabet."""
        return _LAST_SYMBOL // (2 * self.flank + 1)

    def pieces(self, chunker: Chunker, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the :meth:`Chunker.cut` matrices, with per-text starts and lengths in bytes."""
        joined = b" ".join(texts)
        bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        starts, ends = _word_offsets(joined)
        for matrix in chunker.cut(
            _word_hashes(joined, starts, ends), starts.searchsorted(bounds)
        ):
            byte_starts = starts[matrix[1]]
            byte_ends = ends[matrix[1] + matrix[2] - 1]
            matrix[1:3] = byte_starts - bounds[matrix[0]], byte_ends - byte_starts
            yield matrix

    def repeated_runs(
        self, pieces: Sequence[bytes], offsets: Sequence[int], folder: str
    ) -> Runs:
        """Find the byte ranges of repeated windows. Each distinct word or core is one symbol."""
        symbols: dict[bytes, int] = {}
        strings = []
        for piece, start in zip(pieces, offsets):
            words = piece.split()
            words[start : start + self.core] = [
                b" ".join([b"", *words[start : start + self.core]])
            ]
            strings.append(
                [symbols.setdefault(word, len(symbols) + 1) for word in words]
            )
        piece_ids, starts, last_starts = _find_repeated_runs(
            strings, self.flank + 1, folder
        )

        word_starts, word_ends = _word_offsets(b" ".join(pieces))
        first_word = np.cumsum(
            [0, *(len(string) + self.core - 1 for string in strings)]
        )[piece_ids]
        first_byte = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])[piece_ids]
        ends = word_ends[first_word + last_starts + self.size - 1]
        return (
            piece_ids,
            word_starts[first_word + starts] - first_byte,
            ends - first_byte,
        )


Windows = ByteWindows | WordWindows


def _word_offsets(text: bytes) -> np.ndarray:
    """Return a two-row array of word start and end offsets."""
    in_word = np.frombuffer(b"\0" + text.translate(_WORD_BYTE_TABLE) + b"\0", bool)
    return np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()


def _word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word. Its length and first and last 8 bytes suffice for words up to 16 bytes."""
    lengths = (ends - starts).astype(np.uint64)
    uint64_view = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    prefixes = uint64_view[starts] << 64 - 8 * np.minimum(lengths, 8)
    hashes = splitmix64(splitmix64(prefixes) + lengths)
    long_words = np.flatnonzero(lengths > 8)
    hashes[long_words] = splitmix64(
        hashes[long_words] ^ uint64_view[ends[long_words] - 8]
    )
    for i in np.flatnonzero(lengths > 16).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(text[starts[i] : ends[i]])
    return hashes


def _find_repeated_runs(
    strings: Sequence[Sequence[int]], length: int, folder: str
) -> Runs:
    """Return the string index, first and last position of each run of repeated suffixes.

    A suffix counts as repeated if it shares a prefix of at least ``length`` symbols with an
    adjacent entry in the suffix array.
    """
    offsets = np.cumsum([0, *(len(string) + 1 for string in strings)])
    is_repeated = np.zeros(offsets[-1], np.int8)
    last_suffix = 0
    for rows in sort_suffixes(strings, folder):
        suffixes = np.append(last_suffix, rows["suffix"])
        matches = np.flatnonzero(rows["common"] >= length)
        is_repeated[suffixes[matches]] = is_repeated[suffixes[matches + 1]] = 1
        last_suffix = suffixes[-1]

    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=0)).reshape(-1, 2).T
    string_ids = offsets.searchsorted(starts, side="right") - 1
    return string_ids, starts - offsets[string_ids], ends - 1 - offsets[string_ids]
