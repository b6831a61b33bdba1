"""Staging of the yearly registry files from plain CSV, each record with its position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.registry import REGISTRY_COLUMNS, align_registry, stage_rows_with_rejects
from starloom.session import scratch_dir
from starloom.sources.csv_records import read_numbered_csv
from starloom.sources.tables import replace_table, table_path


def stage_registry_files(spark: SparkSession, files: str, target: str | None = None, first: int | None = None) -> DataFrame:
    """Stages the yearly files under ``files``; returns the staged records with their positions.

    ``files`` has a folder ``src_file=<name>`` for each file.  Writes ``stg_reestr_files`` and
    ``stg_reestr_files_quarantine``, which lists every cell that cannot be converted with its record's position
    and original text; both replace those of an earlier run.  ``first`` limits the records of each file.
    """
    target = target or scratch_dir(spark, "registry-files-staging")
    records = read_numbered_csv(spark, files, first=first).withColumnRenamed("record_no", "src_line")
    staging, quarantine = table_path(target, "stg_reestr_files"), table_path(target, "stg_reestr_files_quarantine")
    staged = stage_rows_with_rejects(align_registry(records)).withColumnRenamed("src_line", "record_no")
    replace_table(staged, staging)
    staged = spark.read.parquet(staging)
    cells = staged.where(F.size("rejected_cells") > 0).select("src_file", "record_no", F.explode("rejected_cells").alias("cell"))
    replace_table(cells.where("cell.reason = 'unreadable'").select("src_file", "record_no", "cell.column_name", "cell.raw_value"), quarantine)
    return staged.select("src_file", "record_no", *REGISTRY_COLUMNS)
