"""Checks of registry archives as they are delivered, with totals that need no earlier lines again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.registry import REGISTRY_COLUMNS, REGISTRY_LENGTHS, stage_rows_with_rejects
from starloom.plans.registry_loads import land_archives, landed
from starloom.session import scratch_dir
from starloom.sources.tables import path_exists, read_table, table_path

#: State kept between loads, each load in a folder of its own: digests of all different lines,
#: bad rows by archive, rule and column, and the archives loaded.
DIGESTS, COUNTS, LOG = "delivery_digests", "delivery_counts", "delivery_log"


def _bad_cells(lines: DataFrame) -> DataFrame:
    """``path, rule, column_name, bad_rows`` for values that are too long or cannot be read."""
    staged = stage_rows_with_rejects(lines.withColumnsRenamed({"path": "src_file", "line": "src_line"}))
    long = [F.when(F.length(c) > n, F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name"))) for c, n in REGISTRY_LENGTHS.items()]
    unreadable = F.expr("transform(filter(rejected_cells, c -> c.reason = 'unreadable'), c -> struct('unreadable' as rule, c.column_name as column_name))")
    faults = F.concat(F.filter(F.array(*long), lambda fault: fault.isNotNull()), unreadable)
    return staged.select(F.col("src_file").alias("path"), F.inline(faults)).groupBy("path", "rule", "column_name").agg(F.count(F.lit(1)).alias("bad_rows"))


def check_deliveries(archives: DataFrame, target: str) -> DataFrame:
    """Checks the archives that ``target`` has not loaded yet and returns the report over all loads.

    Each archive counts its values longer than declared (``too_long``), cells that cannot be read (``unreadable``) and
    lines equal to an earlier one of any archive (``repeated``).  ``bad_rows_so_far`` adds up an archive's
    and all earlier ones' rows.  Archives of one load are taken by time, then path; unreadable ones have
    no rows and go to the load's quarantine.  The log is written last, so a stopped load is done again and counts nothing twice.
    """
    spark = archives.sparkSession
    digests, counts, log = (table_path(target, name) for name in (DIGESTS, COUNTS, LOG))
    load = 0
    if path_exists(spark, table_path(log, "load=0/_SUCCESS")):
        known = spark.read.parquet(log)
        latest = known.agg(F.max("load")).first()[0]
        load = 0 if latest is None else latest + 1
        archives = archives.join(known.select("path"), "path", "left_anti")
    if load == 0 or not archives.isEmpty():
        landing = table_path(target, f"delivery_{load}")
        land_archives(archives, landing)
        lines, _ = landed(spark, landing)
        # One row for each archive.
        order = archives.select("path", F.row_number().over(Window.orderBy("modification_time", "path")).alias("nth"))
        digest = F.md5(F.to_json(F.struct(*REGISTRY_COLUMNS))).alias("digest")
        held = lines.select("path", digest).groupBy("path", "digest").agg(F.count(F.lit(1)).alias("n")).join(order, "path")
        held = held.withColumn("first", F.col("nth") == F.min("nth").over(Window.partitionBy("digest")))
        if load:
            seen = spark.read.parquet(digests).where(F.col("load") < load).select("digest", F.lit(True).alias("seen"))
            held = held.join(seen, "digest", "left").withColumn("first", F.col("first") & F.col("seen").isNull()).drop("seen")
        held.write.mode("overwrite").parquet(table_path(landing, "lines"))
        held = spark.read.parquet(table_path(landing, "lines"))
        held.where("first").select("digest").write.mode("overwrite").parquet(f"{digests}/load={load}")
        repeated = held.groupBy("path").agg(F.sum(F.col("n") - F.col("first").cast("long")).alias("bad_rows")).where("bad_rows > 0")
        repeated = repeated.select("path", F.lit("repeated").alias("rule"), F.lit("").alias("column_name"), "bad_rows")
        _bad_cells(lines).unionByName(repeated).join(order, "path").write.mode("overwrite").parquet(f"{counts}/load={load}")
        order.coalesce(1).write.mode("overwrite").parquet(f"{log}/load={load}")
    so_far = Window.partitionBy("rule", "column_name").orderBy("load", "nth")
    report = spark.read.parquet(counts).withColumn("bad_rows_so_far", F.sum("bad_rows").over(so_far))
    return report.select("path", "rule", "column_name", "bad_rows", "bad_rows_so_far")


def registry_delivery_quality(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Checks all stored registry archives that ``target`` has not checked yet; returns the whole report."""
    return check_deliveries(read_table(spark, tables_dir, "registry_archives"), target or scratch_dir(spark, "delivery-quality"))
