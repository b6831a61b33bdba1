"""Appends newly landed registry archives to one typed staging table, each archive once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans.registry import REGISTRY_COLUMNS, stage_rows_with_rejects
from starloom.plans.registry_loads import land_archives, landed
from starloom.session import scratch_dir
from starloom.sources.tables import append_table, path_exists, read_table, table_path

LOG_SCHEMA = (
    T.StructType().add("path", "string").add("status", "string").add("rows_appended", "long").add("unreadable_cells", "long")
)

#: Tables under the target: the staged lines, their unreadable cells, and one row per archive loaded.
STAGING, QUARANTINE, LOG = "stg_archives", "stg_archives_quarantine", "archive_log"


def _write_by_archive(rows: DataFrame, path: str) -> DataFrame:
    """Put each archive's rows in a partition of their own and leave other archives' rows alone.

    An archive that a stopped run wrote without logging it is replaced, not doubled.
    Returns the table as stored.
    """
    rows = rows.withColumn("archive", F.sha2("path", 256))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("archive").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_archives(archives: DataFrame, target: str) -> DataFrame:
    """Stage the archives that ``target``'s load log does not list yet; returns the whole log.

    Every line of a readable archive is cleaned, typed and staged with the
    archive's path; cells that cannot be read go to a quarantine table.  The log
    has ``path``, ``status`` (``appended`` or ``unreadable``), ``rows_appended`` and
    ``unreadable_cells``.  It is written last, so a stopped load starts over.
    """
    spark = archives.sparkSession
    log = table_path(target, LOG)
    if path_exists(spark, table_path(log, "_SUCCESS")):
        archives = archives.join(spark.read.parquet(log).select("path"), "path", "left_anti")
    land_archives(archives, target)
    records, unreadable = landed(spark, target)
    lines = stage_rows_with_rejects(records.withColumnsRenamed({"path": "src_file", "line": "src_line"}))
    lines = lines.withColumnsRenamed({"src_file": "path", "src_line": "line"})
    staged = _write_by_archive(lines.select("path", "line", *REGISTRY_COLUMNS, "rejected_cells"), table_path(target, STAGING))

    loaded = archives.select("path").withColumn("archive", F.sha2("path", 256))
    staged = staged.join(loaded.select("archive"), "archive", "left_semi")
    cells = staged.select("path", "line", F.inline("rejected_cells")).where("reason = 'unreadable'")
    _write_by_archive(cells.drop("reason"), table_path(target, QUARANTINE))
    n_unreadable = F.size(F.filter("rejected_cells", lambda cell: cell.reason == "unreadable"))
    counts = staged.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows_appended"), F.sum(n_unreadable).alias("unreadable_cells")
    )
    entries = (
        loaded.join(unreadable.select("path", F.lit("unreadable").alias("status")).distinct(), "path", "left")
        .join(counts, "path", "left")
        .fillna({"status": "appended", "rows_appended": 0, "unreadable_cells": 0})
    )
    append_table(entries, log, LOG_SCHEMA)
    return spark.read.parquet(log)


def registry_archive_append(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load all stored registry archives that ``target`` has not loaded yet; returns its load log."""
    target = target or scratch_dir(spark, "registry-appends")
    return append_archives(read_table(spark, tables_dir, "registry_archives"), target)
