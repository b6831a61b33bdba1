"""Vectorised work on the texts of an Arrow batch: bounded slices, words and piece lookups."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once in one task, which takes some hundred times their memory; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

#: The six ASCII white-space bytes that separate words.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int | None = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cuts batches into row slices of about ``limit`` bytes of text, or not at all without a limit.

    Yields each slice with its texts' UTF-8 bytes end to end and the offsets
    between them.  A null text counts as empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + (limit or ends[-1]), side="right")))
            part = texts.slice(first, last - first)
            bounds = np.frombuffer(part.buffers()[1], dtype=np.int64)[part.offset : part.offset + len(part) + 1]
            data = np.frombuffer(part.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
            yield batch.slice(first, last - first), data, bounds - bounds[0]
            first = last


@dataclass
class Words:
    """Words of several texts: their bytes, and which belong to which text.

    ``starts`` and ``ends`` are positions in the texts' bytes; the words of
    text ``i`` are those from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    strings: pa.Array

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's number in the list of distinct words, and that list."""
        coded = self.strings.dictionary_encode()
        return coded.indices.to_numpy(), coded.dictionary


def words_of(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Maximal runs of bytes other than the six ASCII white-space bytes."""
    inside = ~SPACES[data]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    fresh[heads] = inside[heads]
    starts = np.flatnonzero(fresh)
    kept = np.cumsum(inside)
    word_bytes = data[inside]
    begins = kept[starts] - 1
    offsets = np.append(begins, len(word_bytes)).astype(np.int64)
    strings = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    )
    return Words(starts, starts + np.diff(offsets), np.searchsorted(starts, bounds), strings)


def spread_out(table: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """End to end, the runs ``table[begins[i] : begins[i] + lengths[i]]``."""
    total = int(lengths.sum())
    shift = begins - (np.cumsum(lengths) - lengths)
    return table[np.repeat(shift, lengths) + np.arange(total)]
