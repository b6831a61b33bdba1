"""Prepares a document corpus for training: filter, group, cut, redact, pack.

Each stage takes ``(spark, docs, tables_dir)``.  ``run`` writes every stage's result
as Parquet and reads it again for the next, so a lost executor costs one stage at
most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import jobs, packing, quality_ledger, repeated_text, similar_documents, surrogates
from starloom.session import scratch_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with ``n_chars`` counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that pass the quality policy in force; a null text fails it, and repeated rows fare alike."""
    ledger = quality_ledger.rule_ledger(docs.select(*COLUMNS))
    return ledger.where(quality_ledger.passes(quality_ledger.CURRENT)).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: that with the smallest id.

    Rows without an id are compared like all others and give way to rows with one.
    Of rows with one id, each text is judged by itself, and equal rows count as a group.
    """
    docs = docs.select(*COLUMNS)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    found = similar_documents.similar_documents(docs.select(row.alias("doc_id"), "text"), width=5, percent=80)
    kept = found.where("doc_id = component_id").groupBy(F.col("doc_id").alias("row")).agg(F.count(F.lit(1)).alias("n"))
    keyed = docs.withColumn("row", row)
    single = keyed.join(kept.where("n = 1"), "row", "left_semi").select(*COLUMNS)
    equal = keyed.join(kept.where("n > 1"), "row", "left_semi").groupBy("row").agg(F.min(F.struct(*COLUMNS)).alias("one"))
    return single.unionByName(equal.select("one.*"))


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that stand in an earlier place too; a document with nothing left goes.

    A null text stays as it is, and repeated rows keep the same.
    """
    cut = repeated_text.remove_repeats(docs.select(*COLUMNS), length=REPEAT_BYTES, keep_first=True)
    left = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return _documents(cut.where("n_removed = 0 or n_removed < n_bytes").withColumn("text", left))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts surrogates in place of personal data and secrets; a null text stays null."""
    return _documents(surrogates.replace_personal_data(docs.select(*COLUMNS), jobs.SURROGATE_KEY))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4096.

    Each row holds the ``ids`` of one piece of a document and their place: a sequence is its
    pieces' ids by ascending ``offset``.  A null text gives the end id alone, and repeated rows are packed apart.
    """
    pieces = packing.token_pieces(docs, jobs.tokenizer_definition("word_bpe_49k.json"), end_id=1, capacity=4096, with_ids=True)
    return packing.pack(pieces, capacity=4096)


#: Bytes of a passage that counts as repeated.
REPEAT_BYTES = 200

STAGES = [
    ("quality rules", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeats),
    ("PII", without_personal_data),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    root = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
