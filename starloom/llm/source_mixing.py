"""Mixes sources to target weights by pivotal dependent rounding.

A source's target over its size is the number of copies that each of its documents
should get.  The whole part is settled; what is left is a chance of one more copy.  Two
documents meet, and words are moved from one to the other, in a random direction and
so far that one of them gets its copy or loses it for good.  Chances stay as they were
on average, and the source's words stay the same exactly.  The other document goes on to
meet the next.  Groups of documents leave one open document each; those meet in a
tree until one is left for each source, which alone can miss the target.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.perfect_hash import mixed
from starloom.session import scratch_dir

#: Documents that meet in one task on average, and groups whose open documents meet next.
GROUP_ROWS, GROUPS_TOGETHER = 50_000, 10_000

#: Runs of visible characters; only ASCII white space separates words.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``source, source_no, source_size, n_rows, target`` for each source of ``sizes``.

    ``sizes`` has ``source, size, n``: the words of each document and its number of
    equal rows.  Sources take the ``weights`` in turn, by code point and null last, and share all
    words by weight.  No target exceeds ``most`` times its source; what is above goes to the others.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    # These windows order one row for each source.
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    weighed = totals.select("*", number.cast("long").alias("source_no"), weight.alias("weight"))
    # Sources reach their limits in this order while the words for each unit of weight rise.
    rising = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    onwards = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = F.coalesce(F.sum("source_size").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) - full) / F.sum("weight").over(onwards)
    share = F.col("weight") * F.max("level").over(everything)
    return weighed.withColumn("level", level).select(
        "source", "source_no", "source_size", "n_rows", F.least(F.col("source_size") * F.lit(float(most)), share).alias("target")
    )


def settle(size: np.ndarray, held: np.ndarray, draws: np.ndarray, last: bool) -> np.ndarray:
    """Gives each document all of its ``size`` words or none, keeping the sum of ``held``.

    ``held`` are the words that each has now, between none and all.  Returns 1 for all, 0 for none and -1
    for the one document that stays open, with its words left in ``held``.  With
    ``last``, that one gets what is nearer.
    """
    taken = np.full(len(size), -1, dtype=np.int8)
    one, words = -1, 0.0
    for i, (full, own, draw) in enumerate(zip(size.tolist(), held.tolist(), draws.tolist(), strict=True)):
        if one < 0:
            one, words = i, own
            continue
        room = float(size[one])
        gain, loss = min(room - words, own), min(words, full - own)
        # The chances are such that neither document gains or loses on average.
        moved = gain if draw * (gain + loss) < loss else -loss
        words, own = words + moved, own - moved
        # Rounding may leave a trifle, but one of the two is settled in any case.
        ends = [(words, one, 0), (room - words, one, 1), (own, i, 0), (full - own, i, 1)]
        _, settled, got = min(ends)
        taken[settled] = got
        if settled == one:
            one, words = i, own
    if one >= 0:
        held[one] = min(max(words, 0.0), float(size[one]))
        if last or held[one] in (0, size[one]):
            taken[one] = 2 * held[one] >= size[one]
    return taken


def meeting(seed: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Lets the open documents of one group meet, the longest first."""

    def meet(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("words", "descending"), ("key", "ascending")])
        held = rows["held"].to_numpy().copy()
        taken = settle(rows["words"].to_numpy(), held, mixed(rows["key"].to_numpy(), seed) / 2.0**64, last)
        rows = rows.set_column(rows.column_names.index("held"), "held", pa.array(held))
        return rows.set_column(rows.column_names.index("taken"), "taken", pa.array(taken))

    return meet


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, text_hash, size, n, source_size, target, copies``, where ``size`` counts the words of the text
    (none for a null text) and ``n`` the rows equal in these columns; each of them is taken ``copies`` times.
    ``source_targets`` gives the targets.  A source's taken words miss its target by at most half of
    one document.  The result depends on the rows and the ``seed`` alone.
    """
    spark = docs.sparkSession
    root = scratch_dir(spark, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), size.alias("size"))
    sized.groupBy(*sized.columns).agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{root}/sizes")
    sizes = spark.read.parquet(f"{root}/sizes")
    source_targets(sizes, weights, most).write.parquet(f"{root}/sources")
    sources = spark.read.parquet(f"{root}/sources")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.select(F.col("source").alias("_source"), "source_no", "source_size", "target", rate.alias("rate"), F.ceil(F.col("n_rows") / GROUP_ROWS).alias("groups"))
    words = F.col("size") * F.col("n")
    whole = F.floor("rate").cast("int")
    key = F.xxhash64("doc_id", "text_hash")
    rated = sizes.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        *sizes.columns,
        "source_size",
        "target",
        whole.alias("copies"),
        "source_no",
        F.pmod(key, "groups").alias("part"),
        key.alias("key"),
        words.alias("words"),
        ((F.col("rate") - whole) * words).alias("held"),
    )
    columns = [*sizes.columns, "source_size", "target", "copies"]
    open_rows = rated.where("held > 0").withColumn("taken", F.lit(-1).cast("byte"))
    n_groups = sources.agg(F.max("groups")).first()[0] or 1
    mix, step = rated.where("held = 0").select(columns), 0
    while True:
        open_rows.groupBy("source_no", "part").applyInArrow(meeting(seed + step, n_groups == 1), open_rows.schema).write.parquet(f"{root}/step-{step}")
        met = spark.read.parquet(f"{root}/step-{step}")
        mix = mix.unionByName(met.where("taken >= 0").withColumn("copies", F.col("copies") + F.col("taken")).select(columns))
        if n_groups == 1:
            return mix
        n_groups, step = -(-n_groups // GROUPS_TOGETHER), step + 1
        open_rows = met.where("taken < 0").withColumn("part", F.floor(F.col("part") / GROUPS_TOGETHER))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it, with all their columns."""
    wanted = mix.where("copies > 0").select(F.col("doc_id").alias("_doc"), F.col("source").alias("_from"), F.col("text_hash").alias("_hash"), F.col("copies").alias("_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_from")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(wanted, same).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(docs.columns)
