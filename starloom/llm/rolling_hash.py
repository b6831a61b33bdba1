"""Fingerprints of all byte strings of one length in a buffer, by array operations."""

from __future__ import annotations

import numpy as np

from starloom.llm.perfect_hash import mixed

#: An odd number and its inverse modulo 2**64, and a random number for each byte value.
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = mixed(np.arange(256, dtype=np.uint64), 3)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class RollingHash:
    """Fingerprints of any strings within ``data``; equal strings have equal ones."""

    def __init__(self, data: np.ndarray):
        terms = BYTE_VALUES[data] * powers(BASE, len(data))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.shift = powers(INVERSE, len(data) + 1)

    def all_of(self, length: int) -> np.ndarray:
        """Fingerprints of the strings of ``length`` at every place where one fits."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * self.shift[:n], 4)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the strings from ``starts`` up to ``ends``."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts] + (ends - starts).astype(np.uint64), 5)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
