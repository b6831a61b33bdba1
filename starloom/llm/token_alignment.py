"""Aligns the tokens that two tokenizers cut the same texts into.

Tokens of both are nodes, and each points to the token reaching farthest to the right
among those it overlaps.  Following the pointers of pointers, all at once, every
token soon knows the last token of its group: the stretch between two places where
both tokenizers cut.

Which pairs of tokens belong together is judged by the whole corpus.  Texts are
handled in blocks that list each pair once, so few rows are needed to count the
documents that hold a pair, and to bring the counts back.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrow_text import spread_out, text_slices
from starloom.llm.prefix_bpe import byte_symbols
from starloom.llm.token_encoder import Remembered
from starloom.session import scratch_dir

#: Text bytes whose pairs are listed together.
BLOCK_BYTES = 24 << 20

#: Distinct pieces whose alignment one Python worker remembers: as many recent ones, and as many older.
REMEMBERED_PIECES = 150_000

#: Texts whose pairs' counts are fetched at once.
TEXTS_LOOKED_UP = 500

SPACE = "▁"


class ByteTokens:
    """Encodes with a byte-level ``tokenizers`` definition, special tokens' strings being plain text."""

    def __init__(self, spec: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec.decode())
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.tokenizer.encode_special_tokens = True
        added = self.tokenizer.get_added_tokens_decoder()
        byte = {symbol: value for value, symbol in enumerate(byte_symbols())}
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = token.encode() if i in added else bytes(byte[symbol] for symbol in token)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text."""
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceTokens:
    """Encodes with a ``sentencepiece`` model that puts a space before each text."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.cuts_words = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.space = self.model.piece_to_id(SPACE)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, all of which start with the space that the model would add."""
        plain = [text[1:] for text in texts]
        return [ids if text else [self.space] for text, ids in zip(plain, self.model.encode(plain, num_threads=1), strict=True)]


def common_pieces(data: np.ndarray, bounds: np.ndarray, cuts_words: bool) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Cuts texts before spaces where a word starts for both tokenizers, and gives each text's first piece.

    These are spaces behind a visible ASCII character or a letter of two bytes.  Byte-level tokenizers look ahead
    in white space only, and a piece model whose pieces hold spaces at their start alone never joins across.
    """
    cut = np.zeros(len(data), dtype=bool)
    if cuts_words and len(data) > 2:
        before = data[1:-1]
        cut[2:] = (data[2:] == 0x20) & ((before > 0x20) & (before < 0x7F) | (before >= 0x80) & (data[:-2] > 0xC2) & (data[:-2] < 0xE0))
    cut[bounds[:-1]] = True
    starts = np.flatnonzero(cut)
    offsets = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(starts, bounds)


def last_of_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of both tokenizers, first all A's, the last B token of its group.

    ``ends_a`` and ``ends_b`` are the places where the tokens end.  Each token points to the overlapping one
    that ends last, and B tokens that end with an A token to themselves.
    """
    to_b, to_a = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    n_a = len(ends_a)
    own = n_a + np.arange(len(ends_b))
    target = np.concatenate([n_a + to_b, np.where(ends_a[to_a] == ends_b, own, to_a)])
    while True:
        farther = target[target]
        if (farther == target).all():
            return target - n_a
        target = farther


def written_groups(ids: list[np.ndarray], groups: list[np.ndarray]) -> tuple[bytes, np.ndarray]:
    """All groups of tokens, written as ``a1,a2|b1;a3|b2,b3;``, and the place after each."""
    both = np.concatenate(groups)
    order = np.argsort(both, kind="stable")
    side = np.repeat([0, 1], list(map(len, groups)))[order]
    shown = [b"%d," % i for i in np.concatenate(ids)[order].tolist()]
    ends = np.cumsum(np.fromiter(map(len, shown), dtype=np.int64, count=len(shown)))
    written = np.frombuffer(bytearray(b"".join(shown)), dtype=np.uint8)
    closing = ends[np.flatnonzero(np.diff(both[order], append=-1))]
    written[ends[np.flatnonzero(np.diff(side))] - 1] = ord("|")
    written[closing - 1] = ord(";")
    return written.tobytes(), closing


class Aligner:
    """Aligns texts piece by piece, and each distinct piece once."""

    def __init__(self, byte_spec: bytes, piece_model: bytes):
        self.sides = ByteTokens(byte_spec), PieceTokens(piece_model)
        self.known = Remembered(limit=REMEMBERED_PIECES)

    def _align_pieces(self, pieces: list[str]) -> list[tuple[bytes, bytes]]:
        """For each piece its counts of tokens, groups and links with the linked ids, and its groups as text.

        A piece that differs from its tokens' bytes has no tokens, which shows in its count of groups.
        """
        raw = [piece.encode() for piece in pieces]
        bounds = np.cumsum([0, *map(len, raw)])
        whole = np.ones(len(pieces), dtype=bool)
        coded = []
        for side in self.sides:
            found = side.encode(pieces)
            offsets = np.cumsum([0, *map(len, found)])
            ids = np.fromiter(chain.from_iterable(found), dtype=np.int64, count=offsets[-1])
            tokens = list(map(side.bytes.__getitem__, ids.tolist()))
            ends = np.cumsum([0, *map(len, tokens)])
            if not np.array_equal(ends[offsets], bounds) or b"".join(tokens) != b"".join(raw):
                whole &= [b"".join(tokens[a:b]) == piece for a, b, piece in zip(offsets[:-1], offsets[1:], raw, strict=True)]
            coded.append((ids, np.diff(ends), np.diff(offsets)))
        counts = [n * whole for _, _, n in coded]
        ids = [flat[np.repeat(whole, n)] for flat, _, n in coded]
        ends = [np.cumsum(sizes[np.repeat(whole, n)]) for _, sizes, n in coded]
        last = last_of_groups(*ends)
        closing = np.flatnonzero(np.bincount(last))
        group = np.searchsorted(closing, last)
        written, after = written_groups(ids, [group[: len(ids[0])], group[len(ids[0]) :]])
        # Each stretch between neighbouring cuts of either tokenizer lies in one token of both.
        cuts = np.sort(np.concatenate(ends))
        cuts = cuts[np.flatnonzero(np.diff(cuts, append=-1))]
        a, b = (flat[np.searchsorted(e, cuts)] for flat, e in zip(ids, ends, strict=True))
        pairs = a << 32 | b
        piece_ends = ends[1][np.cumsum(counts[1])[whole] - 1]
        n_groups, n_links = np.zeros((2, len(pieces)), dtype=np.int64)
        group_ends = np.searchsorted(ends[1][closing], piece_ends, side="right")
        link_ends = np.searchsorted(cuts, piece_ends, side="right")
        n_groups[whole], n_links[whole] = np.diff(group_ends, prepend=0), np.diff(link_ends, prepend=0)
        heads = np.stack([*counts, n_groups, n_links], axis=1)
        places = np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(n_groups)])].tolist()
        links = np.concatenate([[0], np.cumsum(n_links)]).tolist()
        return [
            (head.tobytes() + pairs[c:d].tobytes(), written[a : b - 1] if b > a else b"")
            for head, a, b, c, d in zip(heads, places[:-1], places[1:], links[:-1], links[1:], strict=True)
        ]

    def align(self, data: np.ndarray, bounds: np.ndarray, listed: PairList) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
        """Counts and digests of texts, the numbers of all linked pairs, and the offsets between texts."""
        n = len(bounds) - 1
        pieces, firsts = common_pieces(np.insert(data, bounds[:-1], 0x20), bounds + np.arange(n + 1), self.sides[1].cuts_words)
        coded = pieces.dictionary_encode()
        held = self.known.fetch(coded.dictionary.to_pylist(), self._align_pieces)
        which = coded.indices.to_numpy()
        sizes = np.fromiter((len(numbers) for numbers, _ in held), dtype=np.int64, count=len(held)) // 8
        numbers = np.frombuffer(b"".join(numbers for numbers, _ in held), dtype=np.int64)
        heads = (np.cumsum(sizes) - sizes)[:, None] + np.arange(4)
        table = numbers[heads]
        whole = (np.bincount(np.repeat(np.arange(n), np.diff(firsts)), weights=table[which, 2] == 0, minlength=n) == 0) & (np.diff(bounds) > 0)
        counts = [np.diff(np.concatenate([[0], np.cumsum(column[which])])[firsts]) * whole for column in table.T]
        written = [text for _, text in held]
        digests = [
            hashlib.sha256(b";".join(map(written.__getitem__, which[a:b].tolist()))).hexdigest() if good else ""
            for good, a, b in zip(whole, firsts[:-1], firsts[1:], strict=True)
        ]
        linked = np.ones(len(numbers), dtype=bool)
        linked[heads] = False
        links = listed.numbers_of(numbers[linked])
        which = which[np.repeat(whole, np.diff(firsts))]
        lengths = table[:, 3]
        links = spread_out(links, (np.cumsum(lengths) - lengths)[which], lengths[which])
        offsets = np.concatenate([[0], np.cumsum(counts[3])])
        listed.count(links, offsets)
        return dict(zip(["n_a", "n_b", "n_groups"], counts, strict=False)) | {"groups_sha256": digests}, links, offsets


class PairList:
    """Numbers the distinct pairs of a block in order of appearance and counts the texts that hold them."""

    def __init__(self):
        self.numbers: dict[int, int] = {}
        self.texts = np.empty(0, np.int64)

    def numbers_of(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's number, with new ones for new pairs."""
        coded = pa.array(pairs).dictionary_encode()
        known = self.numbers
        numbers = [known.setdefault(pair, len(known)) for pair in coded.dictionary.to_pylist()]
        self.texts = np.concatenate([self.texts, np.zeros(len(known) - len(self.texts), np.int64)])
        return np.array(numbers, dtype=np.int32)[coded.indices.to_numpy()]

    def count(self, numbers: np.ndarray, offsets: np.ndarray) -> None:
        """Counts each text once for each pair it holds."""
        held = np.sort(np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) * len(self.texts) + numbers)
        held = held[np.flatnonzero(np.diff(held, append=-1))]
        self.texts += np.bincount(held % max(1, len(self.texts)), minlength=len(self.texts))


@lru_cache(maxsize=2)
def aligner_for(byte_spec: bytes, piece_model: bytes) -> Aligner:
    """The worker's aligner for two tokenizers, kept between tasks."""
    return Aligner(byte_spec, piece_model)


def align_tokens(docs: DataFrame, byte_spec: bytes, piece_model: bytes) -> DataFrame:
    """How the tokens of two tokenizers, A and B, fit together in each text.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for each row of
    ``docs``.  A encodes the text behind a space, since B adds one.  A link is an overlap of an A
    and a B token, and its count is the number of rows in which the two ids are linked.
    ``n_best`` are the links whose count no other of their A id exceeds, and ``count_sum`` adds up all
    counts.  Texts that are null, empty, or not equal to their tokens' bytes have no tokens.
    """
    spark = docs.sparkSession
    root = scratch_dir(spark, "alignment")
    shared = spark.sparkContext.broadcast((byte_spec, piece_model))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = ["n_a", "n_b", "n_groups"]
    schema = f"block long, doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>, pair long, number int, texts long"
    names = [part.split()[0] for part in schema.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from pyspark import TaskContext

        aligner = aligner_for(*shared.value)
        block, size, listed = TaskContext.get().partitionId() << 32, 0, PairList()

        def batch(n: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
            columns["block"] = pa.array(np.full(n, block))
            types = {"doc_id": doc_type, "groups_sha256": pa.string(), "links": pa.list_(pa.int32()), "number": pa.int32()}
            return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(n, types.get(c, pa.int64()))) for c in names], names)

        def pairs_of_block() -> pa.RecordBatch:
            numbers = pa.array(np.arange(len(listed.texts), dtype=np.int32))
            return batch(len(numbers), {"pair": pa.array(list(listed.numbers), pa.int64()), "number": numbers, "texts": pa.array(listed.texts)})

        for rows, data, bounds in text_slices(batches):
            doc_type = rows.column("doc_id").type
            found, links, offsets = aligner.align(data, bounds, listed)
            links = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(links, pa.int32()))
            yield batch(len(rows), {"doc_id": rows.column("doc_id"), "links": links, **{k: pa.array(v) for k, v in found.items()}})
            size += len(data)
            if size >= BLOCK_BYTES:
                yield pairs_of_block()
                block, size, listed = block + 1, 0, PairList()
        if size:
            yield pairs_of_block()

    docs.select("doc_id", "text").mapInArrow(align, schema).write.parquet(f"{root}/blocks")
    pairs = spark.read.parquet(f"{root}/blocks").where("pair is not null").select("block", "pair", "number", "texts")
    counts = pairs.groupBy("pair").agg(F.sum("texts").alias("texts"))
    # An A id meets each B id once here.
    best = F.col("texts") == F.max("texts").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select("pair", "texts", best.alias("best"))
    judged = pairs.drop("texts").join(counts, "pair").select("block", "number", "texts", "best")
    texts = spark.read.parquet(f"{root}/blocks").where("pair is null").select("block", "doc_id", *counted, "groups_sha256", "links")

    def look_up(left: pa.Table, right: pa.Table) -> pa.Table:
        aligner_for.cache_clear()  # A worker that aligned before holds much memory for it.
        order = right["number"].to_numpy()
        count, top = np.zeros(len(right), np.int64), np.zeros(len(right), np.int64)
        count[order], top[order] = right["texts"].to_numpy(), right["best"].to_numpy()
        found = []
        for first in range(0, len(left), TEXTS_LOOKED_UP):
            links = left["links"].slice(first, TEXTS_LOOKED_UP).combine_chunks()
            offsets = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
            which = links.flatten().to_numpy()
            found.append([np.diff(offsets), *(np.diff(np.concatenate([[0], np.cumsum(x[which])])[offsets]) for x in (top, count))])
        sums = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
        columns = [left["doc_id"], *(left[c] for c in counted), *sums, left["groups_sha256"]]
        return pa.Table.from_arrays(columns, [c.split()[0] for c in result.split(", ")])

    result = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return texts.groupBy("block").cogroup(judged.groupBy("block")).applyInArrow(look_up, result)
