"""The rental snowflake as declared: rows that break a declaration are refused and reported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.rental import (
    RENTAL_FOREIGN_KEYS,
    RENTAL_LENGTH_TABLES,
    RENTAL_LENGTHS,
    RENTAL_TABLES,
    rental_warehouse,
)
from starloom.session import scratch_dir
from starloom.sources.tables import rebuild_table, replace_table, row_count, table_path

#: Columns besides the id that must have a value.
REQUIRED: dict[str, tuple[str, ...]] = {"DimHostsSince": ("day", "month", "year")}

REFUSALS = "RefusedRows"


def broken_rules(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``table_name, id, reason`` for each declared rule that a row of ``table`` breaks.

    ``parents`` are the loaded tables that its foreign keys refer to.
    """
    rules = [(F.col(c).isNull(), f"{c} is missing") for c in ("id", *REQUIRED.get(table, ()))]
    for c in RENTAL_LENGTH_TABLES.get(table, ()):
        rules.append((F.char_length(c) > RENTAL_LENGTHS[c], f"{c} is longer than {RENTAL_LENGTHS[c]} characters"))
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(reason)) for broken, reason in rules]))
    found = [
        rows.select("id", F.explode(reasons).alias("reason")),
        rows.groupBy("id").count().where("count > 1").select("id", F.lit("id is repeated").alias("reason")),
    ]
    for child, key, parent in RENTAL_FOREIGN_KEYS:
        if child == table:
            orphans = rows.join(parents[parent].select(F.col("id").alias(key)), key, "left_anti")
            found.append(orphans.select("id", F.lit(f"{key} has no row in {parent}").alias("reason")))
    return reduce(DataFrame.unionByName, found).select(F.lit(table).alias("table_name"), "id", "reason")


def rebuild_declared(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Replace the ten tables under ``target`` by the rows under ``source`` that keep every declaration.

    Parents are loaded first, so a row that refers to a refused row is refused
    too.  Returns ``table_name, loaded_rows, refused_rows``; the refused rows' ids
    and reasons are in ``RefusedRows``, which is replaced with the tables.
    """
    loaded, refused, counts = {}, table_path(target, REFUSALS), []
    for position, table in enumerate(RENTAL_TABLES):
        rows = spark.read.parquet(table_path(source, table))
        broken = broken_rules(rows, table, loaded)
        if position:
            broken.write.mode("append").parquet(refused)
        else:
            replace_table(broken, refused)
        bad = spark.read.parquet(refused).where(F.col("table_name") == table).select("id").distinct()
        limits = {c: RENTAL_LENGTHS[c] for c in RENTAL_LENGTH_TABLES.get(table, ())}
        kept = rows.where("id is not null").join(bad, "id", "left_anti").select(*rows.columns)
        path = table_path(target, table)
        rebuild_table(kept, path, rows.schema, ("id", *REQUIRED.get(table, ())), limits)
        loaded[table] = spark.read.parquet(path)
        n_loaded = row_count(spark, path)
        counts.append((table, n_loaded, rows.count() - n_loaded))
    return spark.createDataFrame(counts, "table_name string, loaded_rows long, refused_rows long")


def rental_declared_rebuild(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the rental tables, then load the rows that keep the declared lengths, keys and NOT NULL."""
    source = scratch_dir(spark, "rental-rows")
    rental_warehouse(spark, tables_dir, source)
    return rebuild_declared(spark, source, target or scratch_dir(spark, "rental-declared"))
