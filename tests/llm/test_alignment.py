import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import token_alignment
from starloom.llm.prefix_bpe import byte_symbols
from starloom.llm.token_alignment import align_tokens

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def definitions():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes()


def brute_force(texts, definitions):
    """Encodes whole texts with both libraries and compares all token places."""
    byte_tokens = Tokenizer.from_str(definitions[0].decode())
    byte_tokens.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=definitions[1])
    value = {symbol: i for i, symbol in enumerate(byte_symbols())}
    found, holders = [], defaultdict(set)
    for row, (doc_id, text) in enumerate(texts):
        a, b, links, groups = [], [], [], []
        if text:
            a = [(i, bytes(value[s] for s in byte_tokens.id_to_token(i))) for i in byte_tokens.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
                a, b = [], []
        i = j = end_a = end_b = 0
        group = ([], [])
        while i < len(a) or j < len(b):
            if end_a <= end_b:
                group[0].append(a[i][0])
                end_a += len(a[i][1])
                i += 1
                if end_a - len(a[i - 1][1]) < end_b:
                    links.append((a[i - 1][0], b[j - 1][0]))
            else:
                group[1].append(b[j][0])
                end_b += len(b[j][1])
                j += 1
                links.append((a[i - 1][0], b[j - 1][0]))
            if end_a == end_b:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = ([], [])
        for pair in links:
            holders[pair].add(row)
        found.append((doc_id, a, b, links, groups))
    best = Counter()
    for (a, _), rows in holders.items():
        best[a] = max(best[a], len(rows))
    for doc_id, a, b, links, groups in found:
        counts = [len(holders[pair]) for pair in links]
        top = sum(n == best[pair[0]] for n, pair in zip(counts, links, strict=True))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield doc_id, len(a), len(b), len(groups), len(links), top, sum(counts), digest


def test_alignment_equals_brute_force(spark, documents, texts, definitions, monkeypatch):
    draw = random.Random(4)
    alphabet = ["a", "B", "é", "日", "　", " ", "▁", " ", "  ", "\n", "\t", "\0", "🙂", "́", "<s>", "<0x0A>", "<|endoftext|>", "ing", "'s", "12"]
    made_up = [(2 * 10**6 + i, "".join(draw.choices(alphabet, k=draw.randrange(1, 30)))) for i in range(600)]
    docs = documents.unionByName(spark.createDataFrame(made_up, documents.schema)).withColumn("n_a", F.lit("clash"))
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 100_000)
    found = align_tokens(docs, *definitions)
    assert found.columns == COLUMNS
    assert Counter(map(tuple, found.collect())) == Counter(brute_force(texts + made_up, definitions))


def test_alignment_without_tokens(spark, definitions):
    schema = "doc_id string, text string"
    assert align_tokens(spark.createDataFrame([], schema), *definitions).count() == 0
    found = align_tokens(spark.createDataFrame([("x", None), (None, ""), ("y", "▁")], schema), *definitions).collect()
    assert {tuple(r) for r in found} == {(i, 0, 0, 0, 0, 0, 0, "") for i in ("x", None, "y")}


def test_counts_are_fetched_for_a_few_texts_at_a_time(spark, definitions, monkeypatch):
    monkeypatch.setattr(token_alignment, "TEXTS_LOOKED_UP", 3)
    # Texts made up for the test.
    rows = [(i, " ".join(["some", "words", "again", "日本"][: i % 5]) or None) for i in range(20)]
    found = align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *definitions).collect()
    assert Counter(map(tuple, found)) == Counter(brute_force(rows, definitions))
