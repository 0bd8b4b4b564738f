"""Minimal perfect hash that maps n known keys to slots 0 to n - 1, using about 3.3 bits per key.

Each level is a bit array with two positions per unassigned key. A key that hashes to a position
without a collision sets that bit; colliding keys move on to the next level. A key's slot is the
rank of its bit, i.e. the number of set bits before it (Limasset, Rizk, Chikhi and Peterlongo, "Fast
and Scalable Minimal Perfect Hashing for Massive Key Sets", 2017). Each key is a row of two uint64s.
"""

from __future__ import annotations

import numpy as np

from clipkeep.llm.tasks import splitmix64
from clipkeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SLOTS_PER_KEY = 2


class PerfectHash:
    """Stores all levels' bit arrays in ``words`` and each level's word count in ``level_words``."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray) -> None:
        self.level_words, self.words = level_words, words
        popcounts = np.bitwise_count(words)
        self._ones_before = popcounts.cumsum(dtype=np.int64) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            word_count = _SLOTS_PER_KEY * len(keys) // 64 + 1
            positions = _places(keys, len(levels), word_count)
            is_unique = np.bincount(positions, minlength=64 * word_count) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        words = np.concatenate([np.empty(0, np.uint64), *levels])
        return cls(np.array(list(map(len, levels)), np.int64), words)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or to a known key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, word_count in enumerate(self.level_words.tolist()):
            positions = _places(keys[pending], level, word_count)
            idx = word_offset + (positions >> 6)
            masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = self.words[idx] & masks != 0
            ranks = self._ones_before[idx] + np.bitwise_count(
                self.words[idx] & masks - 1
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + word_count
        return slots


def _places(keys: np.ndarray, level: int, word_count: int) -> np.ndarray:
    hashes = splitmix64(splitmix64(keys[:, 0] + level) ^ keys[:, 1])
    return (hashes % (64 * word_count)).astype(np.int64)
