"""Exact token ids of whole texts at the cost of their distinct pieces.

A text is cut where the tokenizer cuts it anyway, each distinct piece is
encoded once by the ``tokenizers`` library and remembered, and the ids are put
together with array operations.
"""

from __future__ import annotations

import hashlib
import os
from array import array

import numpy as np
import pyarrow as pa

from starloom.llm.arrow_text import spread_out

#: Pieces whose ids one Python worker remembers: as many recent ones, and as many older.
REMEMBERED = 250_000

_ENCODERS: dict[str, TextEncoder] = {}


class Remembered:
    """A bounded memory of results: what is not asked for again is forgotten first."""

    def __init__(self, limit: int = REMEMBERED):
        self.limit, self.recent, self.older = limit, {}, {}

    def fetch(self, keys: list, compute) -> list:
        """Results of distinct ``keys``; ``compute`` gets the list of unknown ones."""
        if len(self.recent) > self.limit:
            self.recent, self.older = {}, self.recent
        recent, older = self.recent, self.older
        found = list(map(recent.get, keys))
        missing = [i for i, result in enumerate(found) if result is None]
        new = []
        for i in missing:
            found[i] = older.get(keys[i])
            if found[i] is None:
                new.append(i)
            else:
                recent[keys[i]] = found[i]
        if new:
            for i, result in zip(new, compute([keys[i] for i in new]), strict=True):
                found[i] = recent[keys[i]] = result
        return found


def folded(data: np.ndarray) -> np.ndarray:
    """Lower-cases A to Z, but not where a combining mark may follow."""
    upper = (data >= 0x41) & (data <= 0x5A)
    upper[:-1] &= data[1:] < 0xC4
    return np.where(upper, data | 0x20, data)


def text_pieces(data: np.ndarray, bounds: np.ndarray, drop_space: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Cuts texts at places where BPE tokenizers start a new word anyway.

    These are: before a single space that a visible character follows, after a
    lone line feed, and between an ASCII letter and a full stop or comma.
    White space next to other white space stays in one piece with it, since
    tokenizers look ahead there.  ``drop_space`` leaves out the spaces that
    start a piece.  Returns all pieces and the index of each text's first one.
    """
    cut = np.zeros(len(data), dtype=bool)
    cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    if len(data) > 2:
        # Lead bytes of characters that may be white space count as not visible.
        visible = (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
        cut[:-1] |= (data[:-1] == 0x20) & visible[1:]
        plain = visible & (data < 0x7F)
        cut[2:] |= plain[:-2] & (data[1:-1] == 0x0A) & visible[2:]
        letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
        cut[1:] |= letter[:-1] & ((data[1:] == 0x2E) | (data[1:] == 0x2C))
    starts = np.flatnonzero(cut)
    firsts = np.searchsorted(starts, bounds)
    if drop_space:
        left = ~(cut & (data == 0x20))
        data, starts = data[left], starts - np.cumsum(~left[starts]) + ~left[starts]
    offsets = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(
        pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    )
    return pieces, firsts


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Serves byte-level BPE tokenizers, both those that attach one leading space
    to a word and those that drop white space.  Texts holding an added token's
    own characters are passed to the library whole.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = Remembered()
        ids = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("A b", "a b")]
        self.drops_space = ids[1] == [i for t in "ab" for i in self.tokenizer.encode(t, add_special_tokens=False).ids]
        self.folds_case = ids[0] == ids[1]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and the offsets between the texts."""
        pieces, firsts = text_pieces(folded(data) if self.folds_case else data, bounds, self.drops_space)
        coded = pieces.dictionary_encode()
        ids = self.known.fetch(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), self._encode_pieces)
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        table = np.frombuffer(b"".join(ids), dtype=np.uint32)
        which = coded.indices.to_numpy()
        flat = spread_out(table, (np.cumsum(lengths) - lengths)[which], lengths[which])
        offsets = np.concatenate([[0], np.cumsum(lengths[which])])[firsts]
        return self._with_added_tokens(data, bounds, flat, offsets)

    def _with_added_tokens(self, data, bounds, flat, offsets):
        marked = texts_holding(self.added, data, bounds)
        if not marked:
            return flat, offsets
        parts = [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        for i in marked:
            text = data[bounds[i] : bounds[i + 1]].tobytes().decode()
            parts[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def texts_holding(strings: list[bytes], data: np.ndarray, bounds: np.ndarray) -> set[int]:
    """Indexes of the texts in which one of ``strings`` occurs."""
    raw, found = data.tobytes(), set()
    for string in strings:
        at = raw.find(string)
        while at >= 0:
            found.add(int(np.searchsorted(bounds, at, side="right")) - 1)
            at = raw.find(string, at + 1)
    return found


def encoder_for(spec: str) -> TextEncoder:
    """The worker's encoder for this tokenizer definition, kept between tasks."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(spec)
    return _ENCODERS[key]
