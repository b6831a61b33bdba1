import os

import pytest


@pytest.fixture(scope="session")
def documents(spark, odd_tables):
    """Documents with nulls and repeated rows, and a few extreme texts made up for the tests."""
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet").select("doc_id", "text")
    made_up = ["", None, " ", "a b", "A  b\n", "é" * 600, "xyz" * 400, "one two three " * 40, "<|endoftext|> end", "x  \t y\n\n z"]
    rows = [(10**6 + i, text) for i, text in enumerate(made_up)]
    return docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string")).cache()


@pytest.fixture(scope="session")
def texts(documents):
    return [(row.doc_id, row.text or "") for row in documents.collect()]


@pytest.fixture(scope="session")
def tokenizer_file():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as held:
            return held.read()

    return read
