"""Word-shingle sets of many texts at once, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from starloom.llm.arrow_text import words_of
from starloom.llm.perfect_hash import mixed


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case, all other bytes as they are."""
    return np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` words, ascending, end to end, and the offsets between texts.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = words_of(lower_ascii(data), bounds)
    codes, distinct = words.coded()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.to_pylist()), dtype=np.uint64, count=len(distinct))[codes]
    counts = np.diff(words.offsets)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), n)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + words.offsets[:-1][owner]
    last = words.offsets[1:][owner]
    shingles = np.zeros(len(owner), dtype=np.uint64)
    for k in range(width):
        inside = at + k < last
        shingles = mixed(shingles + np.where(inside, hashes[np.minimum(at + k, len(hashes) - 1)], np.uint64(k)), k)
    order = np.argsort(shingles)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(counts) < 1 << 16 else np.int64), kind="stable")]
    shingles, owner = shingles[order], owner[order]
    fresh = np.ones(len(shingles), dtype=bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[fresh], np.searchsorted(owner[fresh], np.arange(len(counts) + 1))
