"""A minimal perfect hash function for 64-bit keys.

See Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Each
level is a bitset in which a key sets its bit if no other key hashes there; keys that collide move
on to the next level. A key's slot is the number of set bits before its own.
"""

import numpy as np

from txnlake.llm.arrays import lengths_to_offsets, splitmix64

_BITS_PER_KEY = 2
_WORD = np.dtype("<u8")


class PerfectHash:
    """Maps ``n`` distinct keys one-to-one to 0 ... n-1, in under two probes on average."""

    def __init__(self, words_per_level: np.ndarray, words: np.ndarray) -> None:
        self._level_words = words_per_level.astype(np.int64)
        self._words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from an array of distinct int64 keys."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            num_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), num_bits)
            has_single_key = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view(_WORD))
            keys = keys[~has_single_key[positions]]
        return cls(
            np.array([*map(len, levels)]), np.concatenate([np.empty(0, _WORD), *levels])
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, num_words in enumerate(self._level_words):
            positions = _bit_positions(keys[pending], level, 64 * num_words)
            word_indices = level_offset + (positions >> 6)
            bit_masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = (self._words[word_indices] & bit_masks) != 0
            ranks = self._set_before[word_indices] + np.bitwise_count(
                self._words[word_indices] & (bit_masks - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + num_words
        return slots

    def to_bytes(self) -> bytes:
        """Serialize the level count, per-level word counts and bitsets as 64-bit words."""
        header = np.array([len(self._level_words), *self._level_words], _WORD)
        return header.tobytes() + self._words.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialize a hash function written by ``to_bytes``."""
        words = np.frombuffer(data, _WORD)
        return cls(*np.split(words[1:], [int(words[0])]))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return the collision-free fingerprints that slots store to reject unknown keys."""
    return splitmix64(keys.view(np.uint64))


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (
        splitmix64(fingerprints(keys) + np.uint64(level + 1)) % np.uint64(num_bits)
    ).astype(np.int64)
