"""Connects documents whose shingle sets are alike, without comparing all pairs.

1. Documents with equal sets form a class, and one set stands for all.
2. Each set gets keys from its least shingles in random orders.  Linked sets share
   many keys, and sets that have only a passage in common hardly ever one, so equal
   keys gather the sets into small clusters.  Within a slice of the input, only one of
   several sets with a key is sent on, linked to the others.
3. Each cluster's sets are joined in a prefix tree.  A cluster too large for a
   task is cut into blocks, and some of its sets visit all blocks to connect them.
   What is connected then need not meet again: only sets outside the cluster's
   largest component meet all others, in a second join.

The rule for links is exact.  A link is lost only if two sets share no key.  For a link at a
threshold of 85 % itself that happens about once in a billion times, and far less often for closer ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrow_text import text_slices
from starloom.llm.perfect_hash import mixed
from starloom.llm.prefix_tree import components_of
from starloom.llm.shingle_sets import shingle_sets
from starloom.operators.graph import connected_components
from starloom.session import scratch_dir

#: Random orders of all shingles, and keys for each set.  The more orders, the less the keys' chances depend on each other.
ORDERS, KEYS, SEED = 384, 128, 5

#: How often a key agrees between two sets that are just similar enough, at least.
KEY_SHARE = 0.2

#: Shingles of all sets in one block, on average.
BLOCK_SHINGLES = 1_500_000

#: Shingles of the sets that visit all blocks of their cluster, on average.
VISITOR_SHINGLES = 100_000

#: Chosen documents that are sent to all tasks, at most; for more of them, the texts are shuffled instead.
SENT_ROWS = 500_000

#: SQL: the blocks in which a set is joined first.
BLOCK_MEETINGS = """
    if(pmod(xxhash64(set_id, 1), total) < {visitors},
       sequence(0L, blocks - 1), array(pmod(xxhash64(set_id), blocks)))"""

#: SQL: every set meets all ``rests``, the blocks of sets outside the largest component.
REST_MEETINGS = """
    array_union(
        transform(sequence(0L, rests - 1), r -> pmod(xxhash64(set_id), blocks) * rests + r),
        if(outside, transform(sequence(0L, blocks - 1), b -> b * rests + pmod(xxhash64(set_id, 2), rests)), array()))"""


def set_ids(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(sets, 7), dtype=np.uint64)])
    return mixed(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64), 8).view(np.int64)


def signature_keys(sets: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two linked sets share one, and the set that each key belongs to.

    The least of a set's shingles in one of several random orders agrees between two sets as often
    as their similarity says.  A key stands for some of these agreeing together.
    """
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    draw = np.random.default_rng(SEED)
    factors = draw.integers(0, 1 << 63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    together = max(1, int(np.log(KEY_SHARE) / np.log(percent / 100))) if percent < 100 else ORDERS
    placed, least = np.empty_like(sets), np.empty((ORDERS, len(filled)), dtype=np.uint64)
    for k, factor in enumerate(factors):
        np.multiply(sets, factor, out=placed)
        least[k] = mixed(np.minimum.reduceat(placed, offsets[filled]), k)
    keys = [mixed(least[draw.choice(ORDERS, together, replace=False)].sum(axis=0, dtype=np.uint64), k) for k in range(KEYS)]
    return np.concatenate(keys), np.tile(filled, KEYS)


def combined(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keeps one set for each key; each other set with that key gets a key shared with the kept one."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    kept = ids[np.flatnonzero(first)][np.cumsum(first) - 1]
    pairs = np.unique(np.stack([kept, ids])[:, ~first & (ids != kept)], axis=1)
    joint = mixed(mixed(pairs[0].view(np.uint64), 1) + pairs[1].view(np.uint64), 2)
    return np.concatenate([keys[first], joint, joint]), np.concatenate([ids[first], pairs[0], pairs[1]])


def _apart(shown: DataFrame, components: DataFrame) -> DataFrame:
    """Sets of clusters that are not connected throughout.

    Adds ``outside``, whether a set is outside its cluster's largest component, and
    ``rests``, the number of blocks for such sets.
    """
    parts = shown.join(components.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
    parts = parts.withColumn("part", F.coalesce("component", "set_id"))
    sizes = parts.groupBy("cluster", "part").agg(F.sum("n").alias("size"))
    largest = sizes.groupBy("cluster").agg(F.max(F.struct("size", "part")).alias("largest"))
    rests = F.ceil((F.col("total") - F.col("largest.size")) / BLOCK_SHINGLES)
    joined = parts.join(largest, "cluster").withColumn("rests", rests).where("rests > 0")
    return joined.withColumn("outside", F.col("part") != F.col("largest.part"))


def similar_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Words are runs without ASCII white space, with A to Z in lower case.  Two
    documents are linked when their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; ``component_id`` is the smallest
    ``doc_id`` reachable over links.  A document without words, or with a null
    text, is linked with nothing.  Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    root = scratch_dir(spark, "similar")
    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            sets, offsets = shingle_sets(data, bounds, width)
            sizes = np.diff(offsets)
            ids = pa.array(set_ids(sets, offsets), mask=sizes == 0)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes), ids], ["doc_id", "n_shingles", "set_id"])

    def key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in text_slices(batches):
            sets, offsets = shingle_sets(data, bounds, width)
            keys, owners = signature_keys(sets, offsets, percent)
            keys, ids = combined(keys, set_ids(sets, offsets)[owners])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids)], ["key", "set_id"])

    texts.mapInArrow(summarise, f"doc_id {kind}, n_shingles long, set_id long").write.parquet(f"{root}/sets")
    sets = spark.read.parquet(f"{root}/sets")
    keyed = texts.select("text").mapInArrow(key_rows, "key long, set_id long")
    least = F.min("set_id").over(Window.partitionBy("key"))
    keyed.select("set_id", least.alias("least")).where("set_id <> least").distinct().write.parquet(f"{root}/edges")
    edges = spark.read.parquet(f"{root}/edges").select(F.col("set_id").alias("src"), F.col("least").alias("dst"))
    clusters = connected_components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    clusters.write.parquet(f"{root}/clusters")
    clusters = spark.read.parquet(f"{root}/clusters")

    shown = sets.join(clusters, "set_id").groupBy("set_id", "cluster").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    load = shown.groupBy("cluster").agg(F.sum("n").alias("total"))
    shown.join(load, "cluster").withColumn("blocks", F.ceil(F.col("total") / BLOCK_SHINGLES)).write.parquet(f"{root}/shown")
    shown = spark.read.parquet(f"{root}/shown")

    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches):
            found, offsets = shingle_sets(data, bounds, width)
            items = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.view(np.int64)))
            columns = [rows.column("cluster"), rows.column("meetings"), pa.array(set_ids(found, offsets)), items]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "meetings", "set_id", "items"])

    def join_sets(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_id")
        ids = rows.set_id.to_numpy()
        return pd.DataFrame({"src": ids, "dst": ids[components_of(list(rows["items"]), percent)]})

    def join_meetings(chosen: DataFrame, name: str) -> DataFrame:
        """Links between the sets that have one of their ``meetings`` in common."""
        chosen = chosen.select("doc_id", "cluster", "meetings")
        # Left to itself, Spark shuffles all texts before it sees how few documents are chosen.
        listed = texts.join(F.broadcast(chosen) if chosen.count() <= SENT_ROWS else chosen, "doc_id")
        listed = listed.mapInArrow(list_sets, "cluster long, meetings array<long>, set_id long, items array<long>")
        met = listed.select("cluster", F.explode("meetings").alias("meeting"), "set_id", "items").groupBy("cluster", "meeting")
        met.applyInPandas(join_sets, "src long, dst long").write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    links = join_meetings(shown.withColumn("meetings", F.expr(BLOCK_MEETINGS.format(visitors=VISITOR_SHINGLES))), "links")
    if shown.where("blocks > 1").isEmpty():
        joined = links.select(F.col("src").alias("set_id"), F.col("dst").alias("joined"))
    else:
        apart = _apart(shown.where("blocks > 1"), connected_components(links))
        links = links.unionByName(join_meetings(apart.withColumn("meetings", F.expr(REST_MEETINGS)), "more_links"))
        joined = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("joined"))
    members = sets.join(joined, "set_id", "left").withColumn("joined", F.coalesce("joined", "set_id"))
    smallest = members.where("joined is not null").groupBy("joined").agg(F.min("doc_id").alias("component_id"))
    return members.join(smallest, "joined", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
