from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, rows):
    return spark.createDataFrame([(doc_id, text, "en", "web", len(text)) for doc_id, text in rows], COLUMNS)


def numbered(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def test_shared_passages_stay_in_one_document(spark):
    shared = numbered("shared", 60)
    docs = corpus(spark, [(3, f"{numbered('c', 9)} {shared}"), (1, shared), (2, f"{shared} {numbered('b', 9)}")])
    left = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert left == {1: shared, 2: f" {numbered('b', 9)}", 3: f"{numbered('c', 9)} "}


def test_shared_passages_go_where_neighbouring_letters_agree_too(spark):
    shared = numbered("shared", 60)
    rows = [(1, f"a {shared} x"), (1, f"a {shared} x"), (2, f"b {shared} y"), (3, f"b {shared} z"), (4, f"c {shared} y"), (4, f"c {shared} y")]
    left = corpus_pipeline.without_repeats(spark, corpus(spark, rows), "").collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(1, rows[0][1]), (1, rows[0][1]), (2, "by"), (3, "z"), (4, "c"), (4, "c")]


def test_one_row_of_each_group_stays(spark):
    copied, changed, alone = numbered("w", 100), f"{numbered('w', 99)} other", numbered("alone", 50)
    rows = [(7, copied), (7, copied), (5, changed), (7, alone), (None, copied), (None, numbered("n", 40)), (None, numbered("n", 40)), (8, numbered("m", 40)), (8, numbered("m", 40))]
    docs = corpus(spark, rows)
    expected = {(5, changed), (7, alone), (None, numbered("n", 40)), (8, numbered("m", 40))}
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").cache()
    assert kept.count() == 4 and {(r.doc_id, r.text) for r in kept.collect()} == expected
    left = corpus_pipeline.without_repeats(spark, kept, "")
    assert {(r.doc_id, r.text) for r in left.collect()} == expected


def test_packed_sequences_hold_the_tokens_of_the_finished_texts(spark, small_tables, tokenizer_file):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables).cache()
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    expected = {r.doc_id: [*tokenizer.encode(r.text, add_special_tokens=False).ids, 1] for r in docs.collect()}
    sequences, found = defaultdict(list), defaultdict(list)
    rows = corpus_pipeline.run(spark, small_tables).collect()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == len(sequences[r.sequence_id])
        sequences[r.sequence_id] += r.ids
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        found[r.doc_id] += r.ids
    assert found == expected and len(expected) > 50
    assert max(map(len, sequences.values())) <= 4096
