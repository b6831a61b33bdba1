"""A random order for a corpus larger than memory, written as shards.

The first pass scatters records into buckets by a seeded hash; each bucket is
small enough for one task's memory.  The second pass puts every bucket into a
Fisher-Yates order (Spark's ``shuffle``) and writes it.  Buckets follow each other
in the final order, so a record's place is its bucket's first place plus its own
within the bucket, and equal ranges of places make the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Text bytes in a bucket, on average.
BUCKET_BYTES = 16 << 20

#: Bytes counted for a record beside its text.
RECORD_BYTES = 16


def write_shuffled(docs: DataFrame, target: str, n_shards: int, seed: int, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Writes all records in random order to ``n_shards`` shards at ``target`` and returns them as read back.

    Adds ``shard`` (from 0) and ``slot`` (the place in the shard, from 0); columns
    of these names in ``docs`` are replaced.  The shards' record counts differ by
    one at most.  The order depends on ``seed`` and the records alone.  A null
    text counts as empty; repeated records are all kept.
    """
    spark = docs.sparkSession
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES
    total = docs.agg(F.sum(size).alias("bytes")).first()["bytes"] or 0
    n_buckets = max(1, -(-total // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(n_buckets))
    scattered = docs.select(bucket.alias("_bucket"), F.struct(*names).alias("_record"))

    # One row for each bucket: 16 bytes for every BUCKET_BYTES of text.
    counts = docs.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"), F.sum("_n").over(Window.partitionBy()).alias("_all"))
    order = F.shuffle(F.sort_array(F.collect_list("_record")), seed)
    placed = (
        scattered.repartition(n_buckets, "_bucket")
        .groupBy("_bucket")
        .agg(order.alias("_records"))
        .join(F.broadcast(firsts), "_bucket")
        .select("_first", "_all", F.posexplode("_records").alias("_nth", "_record"))
        .withColumn("_place", F.col("_first") + F.col("_nth"))
    )
    # The first _all % n_shards shards take one record more.
    placed = placed.withColumn("_short", F.expr(f"_all div {n_shards}")).withColumn("_longer", F.expr(f"(_all % {n_shards}) * (_short + 1)"))
    shard = F.expr(f"if(_place < _longer, _place div (_short + 1), _all % {n_shards} + (_place - _longer) div greatest(_short, 1))")
    slot = F.expr("if(_place < _longer, _place % (_short + 1), (_place - _longer) % greatest(_short, 1))")
    placed.select("_record.*", slot.alias("slot"), shard.cast("int").alias("shard")).write.partitionBy("shard").parquet(target)
    schema = docs.select(*names).limit(0).schema.add("slot", "long").add("shard", "integer")
    return spark.read.schema(schema).parquet(target)
