"""Ready-made jobs over a folder of tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import multi_index, packing, prefix_bpe, quality_ledger, repeated_text, shard_shuffle, similar_documents, source_mixing, surrogates, token_alignment, token_store, url_cascade, whitening
from starloom.session import scratch_dir

#: Rules for page addresses.
PAGE_RULES = [
    url_cascade.UrlRule("org", "/", "allow"),
    url_cascade.UrlRule("example.org", "/es/", "block"),
    url_cascade.UrlRule("example.org", "/en/1", "block"),
    url_cascade.UrlRule("com", "/fr/", "allow"),
    url_cascade.UrlRule("com", "/de/", "block"),
]

#: Secret key of the surrogates; without one in ``SURROGATE_KEY``, every process draws its own, and its surrogates differ.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)


def tokenizer_definition(name: str) -> str:
    """A tokenizer file of the folder in ``TOKENIZER_DIR``, as text for the tasks."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' token ids to keyed files and reads every document back by its key."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    spec = tokenizer_definition("byte_bpe_50k.json")
    store = token_store.write_token_store(docs, spec, scratch_dir(spark, "token-store"), end_id=2)
    found = token_store.read_ids(store, token_store.stored_keys(spark, store), digests=True)
    return found.select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule ledger of all documents, with the base rules' and the whole policy's verdicts."""
    ledger = quality_ledger.rule_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_ledger.passes("base")).alias("base_failed"),
        quality_ledger.passes(quality_ledger.CURRENT).alias("kept"),
        "failures",
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return multi_index.nearest_neighbours(vectors, "vec_id % 100 = 0")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return prefix_bpe.encode_and_decode(docs, tokenizer_definition("word_bpe_49k.json"), digests=True)


def shuffled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents in random order to 40 shards and tells where each one is."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    written = shard_shuffle.write_shuffled(docs, scratch_dir(spark, "shards"), n_shards=40, seed=17)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + shard_shuffle.RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens, cut at 4096 and packed into sequences of 4096."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return packing.pack(packing.token_pieces(docs, tokenizer_definition("word_bpe_49k.json"), end_id=1, capacity=4096), capacity=4096)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return url_cascade.judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key=SURROGATE_KEY)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by near-equal sets of four-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similar_documents.similar_documents(docs, width=4, percent=85)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    cut = repeated_text.remove_repeats(docs, length=400)
    # Cuts may fall within a character, which then reads as the replacement character.
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    mix = source_mixing.mix_sources(docs, weights=(1, 2, 3), most=3)
    each = F.when(F.col("n") > 1, F.sequence(F.lit(1), F.col("n"))).otherwise(F.array(F.lit(1)))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix.withColumn("row", F.explode(each)).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def token_alignment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer fit together in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = Path(os.environ["TOKENIZER_DIR"])
    specs = ((folder / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(docs, *specs)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on up to 32 whitened principal components."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    usable = whitening.finite_vectors(vectors, "embedding").select("vec_id", steps.alias("embedding"))
    return whitening.whiten(usable, "embedding", n_components=32)
