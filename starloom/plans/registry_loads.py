"""Registry loads: yearly files, ZIP archives, the restartable warehouse and merges.

``load_registry_archives`` is the whole registry job: archives are decoded
into a landing table, unreadable archives quarantined, rows staged and the
star written, each step logged so a stopped run resumes without doubling
anything.  ``merge_into_star`` adds newly arrived files to an existing star.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.head import head_per_file
from starloom.operators.keys import DEFAULT_BROADCAST_ROWS, assign_ids, fits_broadcast
from starloom.operators.profiling import repeated_lines
from starloom.operators.star import DimensionSpec, StarSpec, all_members, build_calendar, build_fact
from starloom.plans.registry import (
    LOADED_ROWS,
    REGISTRY_COLUMNS,
    REGISTRY_SOURCES,
    REGISTRY_STAR,
    align_registry,
    read_registry_sources,
    read_staging,
    table_counts,
    write_staging,
)
from starloom.session import scratch_dir
from starloom.sources.archives import decode_zipped_csv, split_archive_records
from starloom.sources.csv import read_delimited_layouts, write_csv
from starloom.sources.tables import path_exists, read_table, replace_table, table_path

DEFAULT_HEAD_ROWS = 500


# ---------------------------------------------------------------- yearly files


def registry_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeating an earlier line of the same file verbatim, with the first such line."""
    return repeated_lines(read_registry_sources(spark, tables_dir), REGISTRY_COLUMNS)


def registry_head_per_file(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_HEAD_ROWS
) -> DataFrame:
    """The first ``n`` data lines of each yearly file, values unchanged."""
    return head_per_file(read_registry_sources(spark, tables_dir), n)


def write_registry_files(df: DataFrame, root: str) -> None:
    """Write rows as ``;``-separated files, one folder per ``src_file``, lines in order.

    Rows are range-partitioned on (file, line) and sorted within partitions,
    so each file's parts hold its lines in order without any task holding a
    whole file; adaptive execution fits the number of parts to the data.
    Parts are compressed, since the text repeats itself a lot.
    ``src_line`` is written as the first column so line numbers survive the
    round trip.
    """
    ordered = df.repartitionByRange("src_file", "src_line").sortWithinPartitions(
        "src_file", "src_line"
    )
    write_csv(ordered, root, sep=";", partition_by=["src_file"], compression="gzip")


def registry_files_union(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Write the yearly files as CSV, each in its own header layout, read them back by name.

    Files of one layout (the 2020 layout lacks VIN and orders columns
    differently) share a folder and are read together; the layouts are read
    separately and unioned by column name, so no value shifts column.
    """
    target = target or scratch_dir(spark, "registry-files")
    layouts = []
    for name in REGISTRY_SOURCES:
        source = read_table(spark, tables_dir, name)
        folder = table_path(target, name)
        write_registry_files(source, folder)
        layouts.append(folder)
    back = read_delimited_layouts(spark, layouts, sep=";")
    typed = back.withColumn("src_line", F.col("src_line").cast("bigint"))
    return align_registry(typed)


# ---------------------------------------------------------------- archives


ARCHIVE_TABLES = ("reestr_landing", "archive_quarantine")


def read_registry_archives(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Rows of every readable registry archive; unreadable archives go to a quarantine table.

    The archives are decoded once into a landing table; the quarantine
    (``path``, ``reason``) and the returned rows are both cut from it.
    """
    target = target or scratch_dir(spark, "registry-archives")
    archives = read_table(spark, tables_dir, "registry_archives")
    land_archives(archives, target)
    records, _ = landed(spark, target)
    return records


def land_archives(archives: DataFrame, target: str) -> None:
    """Decode archives into ``reestr_landing`` and write ``archive_quarantine`` from it."""
    spark = archives.sparkSession
    landing = table_path(target, "reestr_landing")
    decoded = decode_zipped_csv(archives, REGISTRY_COLUMNS)
    replace_table(decoded, landing)
    _, quarantine = split_archive_records(spark.read.parquet(landing))
    replace_table(quarantine, table_path(target, "archive_quarantine"))


def landed(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """(records of readable archives, quarantine) from a landing table."""
    decoded = spark.read.parquet(table_path(target, "reestr_landing"))
    return split_archive_records(decoded, fits_broadcast(decoded.where("error is not null")))


# ---------------------------------------------------------------- incremental merge


def _null_safe_match(columns: Sequence[str], prefix: str) -> F.Column:
    cond = None
    for c in columns:
        term = F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
        cond = term if cond is None else cond & term
    return cond


def registry_incremental_merge(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Build the star from the 2020 file, then merge the later yearly files into it.

    Returns one row per table with its count after the merge.
    """
    target = target or scratch_dir(spark, "registry-merge")
    first = read_registry_sources(spark, tables_dir, ("registrations_2020",))
    staging, _ = write_staging(first, table_path(target, "batch-1"))
    later = read_registry_sources(spark, tables_dir, ("registrations",))
    staging, _ = write_staging(later, table_path(target, "batch-2"))
    return table_counts(spark, target, REGISTRY_STAR.tables)
