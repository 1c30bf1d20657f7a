"""A minimal perfect hash function that maps n distinct 64-bit keys to indices in [0, n) using a few bits per key.

Implements the cascade of bit arrays from Limasset et al., "Fast and scalable minimal perfect hashing for massive key
sets" (2017). At each level, keys that do not collide set their bit, and colliding keys move on to the next level. A
key's index is the rank of its bit. A lookup visits fewer than two levels on average.
"""

from typing import NamedTuple

import numpy as np

from scoreloom.llm.arrays import hash_int64

BITS_PER_UNPLACED_KEY = 2
NOT_FOUND = -1


class PerfectHash(NamedTuple):
    """A minimal perfect hash stored as one bit array per level.

    ``level_words`` is the number of 64-bit words in each level, ``words`` holds the concatenated levels, and ``ranks``
    is the number of set bits before each word.
    """

    level_words: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for a set of keys. The result is independent of key order."""
        pending, levels = np.unique(keys), []
        while len(pending):
            num_bits = 64 * (BITS_PER_UNPLACED_KEY * len(pending) // 64 + 1)
            positions = _hash_positions(pending, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            pending = pending[~is_unique[positions]]
        words = np.concatenate([np.empty(0, "<u8"), *levels])
        popcounts = np.bitwise_count(words).astype("<u8")
        return cls(
            np.array([len(level) for level in levels], "<u8"),
            words,
            np.cumsum(popcounts) - popcounts,
        )

    @classmethod
    def from_buffer(cls, buffer: object) -> tuple["PerfectHash", int]:
        """Deserialize ``to_bytes`` output without copying, and return the hash function and its size in bytes."""
        data = np.frombuffer(buffer, "<u8")
        header_words = 1 + int(data[0])
        num_words = int(data[1:header_words].sum())
        _, *arrays, _ = np.split(
            data,
            [1, header_words, header_words + num_words, header_words + 2 * num_words],
        )
        return cls(*arrays), 8 * (header_words + 2 * num_words)

    def to_bytes(self) -> bytes:
        """Serialize the level count followed by the three arrays, all as little-endian 64-bit words."""
        return (
            np.concatenate([np.array([len(self.level_words)], "<u8"), *self])
            .astype("<u8")
            .tobytes()
        )

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Look up the index of each key. An unknown key maps to ``NOT_FOUND`` or to another key's index."""
        indices = np.full(len(keys), NOT_FOUND)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, num_words in enumerate(self.level_words.tolist()):
            if not len(pending):
                break
            word, bit = np.divmod(
                _hash_positions(keys[pending], level, 64 * num_words), 64
            )
            word = word_offset + word
            bit = np.uint64(1) << bit.astype(np.uint64)
            is_set = (self.words[word] & bit) != 0
            indices[pending[is_set]] = (
                self.ranks[word] + np.bitwise_count(self.words[word] & (bit - 1))
            )[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + num_words
        return indices


def _hash_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (hash_int64(keys, level) % np.uint64(num_bits)).astype(np.int64)
