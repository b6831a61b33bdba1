import hashlib
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm.packing import best_fit, pack, token_pieces
from starloom.llm.perfect_hash import PerfectHash
from starloom.llm.prefix_bpe import PrefixEncoder, encode_and_decode
from starloom.llm.token_encoder import Remembered
from starloom.llm.token_store import locate, read_ids, stored_keys, write_token_store
from starloom.session import scratch_dir


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def encoded(spec, texts):
    tokenizer = Tokenizer.from_str(spec)
    return [(doc_id, tokenizer.encode(text, add_special_tokens=False).ids) for doc_id, text in texts]


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.arange(5000, dtype=np.uint64) * np.uint64(7)
    assert sorted(PerfectHash.over(keys).slots(keys)) == list(range(5000))
    with pytest.raises(ValueError):
        PerfectHash.over(np.zeros(2, dtype=np.uint64))


def test_token_store_returns_what_the_library_encodes(spark, documents, texts, tokenizer_file):
    spec = tokenizer_file("byte_bpe_50k.json")
    store = write_token_store(documents, spec, scratch_dir(spark, "test-store"), end_id=2)
    found = read_ids(store, stored_keys(spark, store), digests=True).collect()
    expected = Counter((doc_id, len(ids) + 1, crc32([*ids, 2])) for doc_id, ids in encoded(spec, texts))
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected
    start = 0
    for row in sorted(found, key=lambda r: (r.doc_id, r.copy)):
        assert row.start == start
        start += row.n_tokens
    unknown = spark.createDataFrame([(-5, 0), (10**9, 0)], "doc_id long, copy long")
    assert locate(store, unknown).count() == 0


def test_token_store_of_an_empty_table(spark, documents, tokenizer_file):
    store = write_token_store(documents.limit(0), tokenizer_file("byte_bpe_50k.json"), scratch_dir(spark, "test-empty"), end_id=2)
    assert read_ids(store, stored_keys(spark, store)).count() == 0


def test_prefix_encoding_equals_the_library(documents, texts, tokenizer_file):
    spec = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(spec)
    expected = Counter(
        (doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
         hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest())
        for doc_id, ids in encoded(spec, texts)
    )
    assert Counter(map(tuple, encode_and_decode(documents, spec, digests=True).collect())) == expected


def test_prefix_encoding_of_random_words(tokenizer_file):
    spec = tokenizer_file("word_bpe_49k.json")
    tokenizer, encoder, draw = Tokenizer.from_str(spec), PrefixEncoder(spec), random.Random(1)
    for _ in range(5000):
        word = "".join(draw.choice("aaabcdelnoéß7!' ") for _ in range(draw.randint(1, 14)))
        assert encoder.encode(word) == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_packing_keeps_every_token_and_matches_sequential_best_fit():
    draw = random.Random(2)
    for _ in range(150):
        capacity = draw.choice([10, 17, 64])
        counts = {n: draw.randint(1, 9) for n in draw.sample(range(1, capacity + 1), draw.randint(0, 9))}
        gaps = []
        for n in sorted((n for n, times in counts.items() for _ in range(times)), reverse=True):
            fitting = min((g for g in gaps if g >= n), default=None)
            if fitting is None:
                gaps.append(capacity - n)
            else:
                gaps[gaps.index(fitting)] -= n
        sequences = {
            sequence + i // each for _, _, n, sequence, each, _ in best_fit(counts, capacity) for i in range(n)
        }
        assert len(sequences) == len(gaps)


def test_packed_pieces_are_gapless_and_hold_the_library_ids(documents, texts, tokenizer_file):
    spec = tokenizer_file("word_bpe_49k.json")
    rows = pack(token_pieces(documents, spec, end_id=1, capacity=300), capacity=300).collect()
    expected = Counter()
    for doc_id, ids in encoded(spec, texts):
        ids = [*ids, 1]
        for piece, start in enumerate(range(0, len(ids), 300)):
            part = ids[start : start + 300]
            expected[doc_id, piece, start, len(part), crc32(part)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 300


def test_token_store_refuses_a_document_without_a_key(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "a"), (None, "b")], "doc_id long, text string")
    with pytest.raises(Exception, match="doc_id is null"):
        write_token_store(docs, tokenizer_file("byte_bpe_50k.json"), scratch_dir(spark, "test-null"), end_id=2)


def test_token_store_keeps_high_ids(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    store = write_token_store(docs, tokenizer_file("byte_bpe_50k.json"), scratch_dir(spark, "test-wide"), end_id=70_000)
    assert {r.doc_id: r.ids[-1] for r in read_ids(store, stored_keys(spark, store)).collect()} == {1: 70_000, 2: 70_000}


def test_remembered_results_are_computed_once_until_forgotten():
    known, asked = Remembered(limit=2), []

    def compute(keys):
        asked.extend(keys)
        return [key.upper() for key in keys]

    assert known.fetch(["a", "b", "c"], compute) == ["A", "B", "C"]
    assert known.fetch(["d", "b"], compute) == ["D", "B"] and asked == ["a", "b", "c", "d"]
    known.fetch(["e"], compute)
    assert known.fetch(["b", "a"], compute) == ["B", "A"] and asked == ["a", "b", "c", "d", "e", "a"]
