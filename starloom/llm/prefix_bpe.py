"""BPE encoding by dynamic programming over the prefixes of a word.

A BPE encoding is valid exactly when each two neighbouring tokens are, so every
prefix of a word has one last token: the token that ends there and is
compatible with the last token of what precedes it.  A string automaton finds
all tokens that end at each place, a compatibility test picks the right one,
and the stored tokens are followed back from the end of the word.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starloom.llm.arrow_text import text_slices
from starloom.llm.token_encoder import Remembered, folded, text_pieces, texts_holding

#: Added to the code point of a word's last symbol, which BPE tells from the same symbol inside.
WORD_END = 0x10000

#: Answers of the pair test that one worker remembers.
REMEMBERED_PAIRS = 1 << 18

_ENCODERS: dict[str, PrefixEncoder] = {}


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class PrefixEncoder:
    """Encodes and decodes with a tokenizers definition whose words end in a suffix mark."""

    def __init__(self, spec: str):
        import ahocorasick

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(spec)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.folds_case = bool(self.normalizer) and self.normalizer.normalize_str("A") == "a"
        model = json.loads(spec)["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        vocab = model["vocab"]
        self.token = {i: t for t, i in vocab.items()}
        self.added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.token |= {i: t for t, i in self.added.items()}
        self.size = {}
        self.automaton = ahocorasick.Automaton()
        for text, i in vocab.items():
            symbols = self._symbols(text)
            self.size[i] = len(symbols)
            self.automaton.add_word(symbols, i)
        self.automaton.make_automaton()
        self.rank, self.parts = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.rank[vocab[left], vocab[right]] = rank
            self.parts.setdefault(vocab[left + right], (rank, vocab[left], vocab[right]))
        self.compatible = lru_cache(REMEMBERED_PAIRS)(self._compatible)
        self.bytes = {i: s for i, s in enumerate(byte_symbols())}
        self.known = Remembered()

    def _symbols(self, text: str) -> str:
        if self.suffix and text.endswith(self.suffix) and text != self.suffix:
            text = text.removesuffix(self.suffix)
            return text[:-1] + chr(ord(text[-1]) + WORD_END)
        return text

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stood at one end of ``token`` while it was merged, each with the rank that ended it."""
        edge, until = [], float("inf")
        while True:
            edge.append((token, until))
            if token not in self.parts:
                return edge
            until, token = self.parts[token][0], self.parts[token][side]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens' texts across their border.

        Of equal merges the leftmost comes first, hence the unequal signs.
        """
        starts = self._edge(right, 1)
        for a, a_until in self._edge(left, 2):
            for b, b_until in starts:
                merged = self.rank.get((a, b))
                if merged is not None and merged < a_until and merged <= b_until:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given in the vocabulary's byte symbols."""
        if self.suffix:
            word = word[:-1] + chr(ord(word[-1]) + WORD_END)
        last = [-1] * len(word)
        size, compatible = self.size, self.compatible
        for end, token in self.automaton.iter(word):
            if last[end] < 0:
                before = end - size[token]
                if before < 0 or last[before] >= 0 and compatible(last[before], token):
                    last[end] = token
        ids, at = [], len(word) - 1
        while at >= 0:
            ids.append(last[at])
            at -= size[last[at]]
        return ids[::-1]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a text without added tokens."""
        plain = LATIN_WORD.fullmatch(piece)
        if plain:
            return self.encode_word(plain[1].lower().encode().decode("latin-1").translate(self.bytes))
        if self.normalizer:
            piece = self.normalizer.normalize_str(piece)
        return [i for word, _ in self.splitter.pre_tokenize_str(piece) if word for i in self.encode_word(word)]

    def encode(self, text: str) -> list[int]:
        """Ids of any text."""
        if not self.added:
            return self.encode_piece(text)
        border = "|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True))
        return [
            i
            for part in re.split(f"({border})", text)
            for i in ([self.added[part]] if part in self.added else self.encode_piece(part) if part else [])
        ]

    def decode(self, ids: list[int]) -> str:
        """Text of ids, special tokens included: tokens joined by a space, as without a decoder."""
        return " ".join(self.token[i] for i in ids if i in self.token)

    def _written(self, pieces: list[str]) -> list[tuple[int, str, str]]:
        return [(len(ids), " ".join(map(str, ids)), self.decode(ids)) for ids in map(self.encode_piece, pieces)]

    def written(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Of each text: its number of tokens, its ids in decimal, and its decoded text."""
        pieces, firsts = text_pieces(folded(data) if self.folds_case else data, bounds, drop_space=True)
        coded = pieces.dictionary_encode()
        found = self.known.fetch(coded.dictionary.to_pylist(), self._written)
        sizes = np.array([x[0] for x in found], dtype=np.int64)
        which = coded.indices.to_numpy()
        filled = np.concatenate([[0], np.cumsum(sizes[which] > 0)])[firsts].astype(np.int32)
        n_tokens = np.diff(np.concatenate([[0], np.cumsum(sizes[which])])[firsts])
        which = which[sizes[which] > 0]
        joined = [
            pc.binary_join(
                pa.ListArray.from_arrays(filled, pa.array([x[k] for x in found], pa.large_string()).take(which)),
                pa.scalar(" ", pa.large_string()),
            )
            for k in (1, 2)
        ]
        marked = texts_holding([t.encode() for t in self.added], data, bounds)
        if marked:
            columns = [n_tokens.tolist(), *(j.to_pylist() for j in joined)]
            for i in marked:
                ids = self.encode(data[bounds[i] : bounds[i + 1]].tobytes().decode())
                columns[0][i], columns[1][i], columns[2][i] = len(ids), " ".join(map(str, ids)), self.decode(ids)
            n_tokens, joined = np.array(columns[0]), [pa.array(c, pa.large_string()) for c in columns[1:]]
        return n_tokens, *joined


#: A word of basic Latin or Latin-1 letters after at most one space: normalised already but for case.
LATIN_WORD = re.compile("[ \n]?([A-Za-zÀ-ÖØ-öø-ÿ]+)")


def prefix_encoder(spec: str) -> PrefixEncoder:
    """The worker's encoder for this tokenizer definition, kept between tasks."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = PrefixEncoder(spec)
    return _ENCODERS[key]


def _sha256(texts: pa.Array) -> list[str]:
    return [hashlib.sha256(t.as_buffer()).hexdigest() for t in texts.cast(pa.large_binary())]


def encode_and_decode(docs: DataFrame, spec: str, digests: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` of every text; a null text counts as empty.

    ``ids`` are decimal and separated by spaces.  With ``digests`` the two texts
    are replaced by their SHA-256 (``ids_sha256``, ``decoded_sha256``), which
    spares moving texts of twice the input's size.  Repeated rows give repeated
    results, and other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(shared.value)
        for rows, data, bounds in text_slices(batches):
            n_tokens, ids, decoded = encoder.written(data, bounds)
            if digests:
                ids, decoded = _sha256(ids), _sha256(decoded)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n_tokens), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                names,
            )

    names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]
    kinds = [docs.schema["doc_id"].dataType.simpleString(), "long", "string", "string"]
    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True))
    return docs.select("doc_id", "text").mapInArrow(encoded, schema)
