"""Count candidate phrases and their negative border within a single task.

Texts are ASCII-lowercased, split into segments on punctuation and line breaks, and tokenized into
words on spaces and tabs. A phrase is a word n-gram within a segment. Its *prefix* is the phrase
without its last word, and its *suffix* is the phrase without its first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clipkeep.llm.tallies import COUNT_SCHEMA
from clipkeep.llm.tasks import read_parquet_batches, splitmix64
from clipkeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A hash's low bits select a filter word; the six bits at each of these shifts select a bit in it.
BIT_SHIFTS = (40, 46, 52, 58)

_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    _PHRASE_DELIMITERS + b"\t", b"\n" * len(_PHRASE_DELIMITERS) + b" "
).lower()

Test = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CandidateFilter:
    """Bloom filter over phrase hashes. ``word_count`` must be a power of two.

    The filter is the union of its ``layers``: Parquet directories with a word index (``place``) and
    the ``bits`` to set in that word. False positives cause extra counting but never change results.
    """

    word_count: int
    layers: tuple[str, ...]

    def open(self) -> Test:
        """Load the filter within a task and return a vectorized membership test for hashes."""
        words = np.zeros(self.word_count, np.uint64)
        for layer in self.layers:
            for batch in read_parquet_batches(layer):
                words[batch["place"].to_numpy()] |= (
                    batch["bits"].to_numpy().view(np.uint64)
                )

        def might_contain(hashes: np.ndarray) -> np.ndarray:
            masks = np.bitwise_or.reduce(
                [np.uint64(1) << (hashes >> shift & 63) for shift in BIT_SHIFTS]
            )
            return words[hashes & self.word_count - 1] & masks == masks

        return might_contain


class NgramLevel(NamedTuple):
    """The distinct phrases of a given ``length`` whose prefix and suffix are both candidates.

    Each phrase has the offset of one occurrence (``starts``), a count and a hash. ``is_new`` marks
    phrases that became candidates in this pass. ``is_border`` marks non-candidates that entered the
    negative border in this pass. ``new_starts`` holds the offset of every new phrase occurrence.
    """

    length: int
    starts: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray
    is_new: np.ndarray
    is_border: np.ndarray
    new_starts: np.ndarray

    def tallies(
        self, mask: np.ndarray, names: pa.Array | None = None
    ) -> pa.RecordBatch:
        """Return hashes, counts and optional ``names`` for the phrases selected by ``mask``."""
        names = pa.nulls(mask.sum(), pa.binary()) if names is None else names
        columns = [self.hashes[mask].view(np.int64), self.counts[mask], names]
        return pa.record_batch(columns, schema=COUNT_SCHEMA)


class TokenizedBatch:
    """Dictionary-encoded tokens of a record batch with ``lang`` and binary ``text`` columns."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        texts = (
            text.translate(_NORMALIZATION_TABLE) + b"\n"
            for text in batch["text"].to_pylist()
        )
        padded = pa.array(
            (text.replace(b"\n", b" \n ") for text in texts), pa.large_binary()
        )
        tokens = pc.split_pattern(padded, b" ")
        encoded = tokens.flatten().dictionary_encode()
        langs = batch["lang"].dictionary_encode()
        self._spellings = encoded.dictionary.cast(pa.binary())
        self._lang_names = langs.dictionary
        token_ids = encoded.indices.to_numpy()
        is_token = token_ids != self._spellings.index(b"").as_py()
        self._numbers = token_ids[is_token]
        self._is_word = self._numbers != self._spellings.index(b"\n").as_py()
        self._langs = langs.indices.to_numpy().repeat(
            tokens.value_lengths().to_numpy()
        )[is_token]

    def levels(
        self, max_words: int, current_filter: Test, previous_filter: Test | None
    ) -> Iterator[NgramLevel]:
        """Yield one level per phrase length, given the current and previous candidate filters.

        On the first pass, the empty phrase comes first; it occurs once per word and is always a
        candidate. Any other phrase is a candidate only if its prefix and suffix both are.
        """
        word_hashes = _hash_values(self._spellings)
        starts = np.flatnonzero(self._is_word)
        phrase_ids, unique_idx = _factorize(self._langs[starts])
        hashes = _hash_values(self._lang_names)[self._langs[starts[unique_idx]]]
        was_counted = np.full(len(starts), previous_filter is not None)
        if previous_filter is None:
            all_true = np.ones(len(unique_idx), bool)
            yield NgramLevel(
                0,
                starts[unique_idx],
                np.bincount(phrase_ids),
                hashes,
                all_true,
                ~all_true,
                starts,
            )

        for length in range(1, max_words + 1):
            prefix_ids = phrase_ids.astype(np.int64)
            last_word_ids = self._numbers[starts + length - 1]
            phrase_ids, unique_idx = _factorize(
                prefix_ids * len(word_hashes) + last_word_ids
            )
            hashes = (
                splitmix64(hashes[prefix_ids[unique_idx]])
                ^ word_hashes[last_word_ids[unique_idx]]
            )
            is_candidate = current_filter(hashes)
            was_candidate = was_counted[unique_idx] & (
                previous_filter(hashes) if previous_filter else False
            )
            is_new = is_candidate & ~was_candidate
            is_border = ~is_candidate & ~was_counted[unique_idx]
            phrase_stats = starts[unique_idx], np.bincount(phrase_ids), hashes
            yield NgramLevel(
                length, *phrase_stats, is_new, is_border, starts[is_new[phrase_ids]]
            )

            can_extend = (np.diff(starts) == 1) & _and_with_next(
                is_candidate[phrase_ids]
            )
            was_counted = _and_with_next(was_candidate[phrase_ids])[can_extend]
            starts = starts[:-1][can_extend]
            phrase_ids = phrase_ids[:-1][can_extend]

    def new_names(self, level: NgramLevel) -> pa.Array:
        """Serialize each new phrase as its hex-encoded language and its words, space-separated."""
        starts = level.starts[level.is_new]
        hex_langs = [lang.encode().hex() for lang in self._lang_names.to_pylist()]
        words = (
            self._spellings.take(self._numbers[starts + offset])
            for offset in range(level.length)
        )
        phrase_langs = pa.array(hex_langs, pa.binary()).take(self._langs[starts])
        return pc.binary_join_element_wise(phrase_langs, *words, b" ")

    def pieces_with(self, levels: Iterable[NgramLevel]) -> pa.RecordBatch:
        """Return ``lang`` and ``text`` of each segment containing a new phrase from ``levels``."""
        ends = np.flatnonzero(~self._is_word)
        segment_ids = np.unique(
            ends.searchsorted(np.concatenate([level.new_starts for level in levels]))
        )
        lengths = np.diff(ends, prepend=-1)[segment_ids] - 1
        offsets = np.append(0, lengths.cumsum())
        positions = np.arange(offsets[-1]) + (ends[segment_ids] - offsets[1:]).repeat(
            lengths
        )
        words = pa.ListArray.from_arrays(
            offsets, self._spellings.take(self._numbers[positions])
        )
        langs = self._lang_names.take(self._langs[ends[segment_ids]])
        return pa.record_batch({"lang": langs, "text": pc.binary_join(words, b" ")})


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key and the index of one occurrence of each distinct key."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(keys))
    return codes, unique_idx


def _and_with_next(flags: np.ndarray) -> np.ndarray:
    return flags[:-1] & flags[1:]


def _hash_values(values: pa.Array) -> np.ndarray:
    byte_strings = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(values)
    )
