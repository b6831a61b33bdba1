"""A minimal perfect hash over 64-bit keys, with a stored fingerprint per key.

Each level is a bit array.  A key takes the bit its hash points at unless
another key of the level wants the same one; those that clash go on to the next
level.  A key's slot is the number of bits set before its own, so the slots are
gapless and a lookup reads a few bits, however many keys there are.
"""

from __future__ import annotations

import numpy as np

#: Bits of a level for each key that reaches it.
BITS_PER_KEY = 2

#: Levels after which keys that still clash must be equal.
MAX_LEVELS = 64


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash; different keys never share one."""
    x = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits that tell a key in the index from most others."""
    return (mixed(keys, MAX_LEVELS + 1) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """Maps each of ``n`` distinct keys to its own slot from 0 to ``n`` - 1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(np.count_nonzero(bits) for bits in levels)])
        self.ranks = [np.cumsum(bits) - bits for bits in levels]

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError(f"{len(keys)} keys are not distinct")
            size = BITS_PER_KEY * len(keys) + 1
            at = (mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 or any slot for a key that was not indexed."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = (mixed(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            found[left[hit]] = self.before[level] + self.ranks[level][at[hit]]
            left = left[~hit]
        return found
