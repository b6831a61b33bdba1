"""Loads that keep earlier rows, and rebuilds that refuse rows."""

from collections import Counter

from pyspark.sql import functions as F

from starloom.plans import rental
from starloom.plans.archive_appends import LOG, STAGING, append_archives
from starloom.plans.registry import REGISTRY_COLUMNS, unreadable_cells
from starloom.plans.registry_loads import read_registry_archives
from starloom.plans.rental_declared import REFUSALS, rebuild_declared
from starloom.sources.tables import table_path


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_archives_are_appended_once_in_any_deliveries(spark, small_tables, workdir):
    archives = spark.read.parquet(f"{small_tables}/registry_archives.parquet")
    whole, parts = f"{workdir}/whole", f"{workdir}/parts"
    log = rows_of(append_archives(archives, whole))
    first = F.crc32("path") % 2 == 0
    append_archives(archives.where(~first), parts)
    # A stopped load: the lines are staged, but the log does not list the archives.
    logged = spark.read.parquet(table_path(parts, LOG)).collect()
    append_archives(archives.where(first), parts)
    spark.createDataFrame(logged, "path string, status string, rows_appended long, unreadable_cells long").write.mode("overwrite").parquet(table_path(parts, LOG))
    append_archives(archives, parts)
    assert rows_of(append_archives(archives, parts)) == log

    columns = ["path", "line", *REGISTRY_COLUMNS]
    staged = spark.read.parquet(table_path(whole, STAGING)).select(*columns)
    assert rows_of(staged) == rows_of(spark.read.parquet(table_path(parts, STAGING)).select(*columns))
    records = read_registry_archives(spark, small_tables)
    lines = Counter(r.path for r in records.select("path").collect())
    cells = unreadable_cells(records.withColumnsRenamed({"path": "src_file", "line": "src_line"}))
    bad = Counter(r.src_file for r in cells.collect())
    paths = [r.path for r in archives.select("path").collect()]
    assert {(p, n, m) for p, _, n, m in log} == {(p, lines[p], bad[p]) for p in paths}
    assert {p for p, status, _, _ in log if status == "unreadable"} == {p for p in paths if p not in lines}


def test_rebuild_refuses_rows_that_break_declarations(spark, small_tables, workdir):
    source, target = f"{workdir}/source", f"{workdir}/target"
    counts = {r.table_name: r.row_count for r in rental.rental_warehouse(spark, small_tables, source).collect()}
    # One property type gets a longer name than declared.
    path = table_path(source, "DimPropertyType")
    renamed = [(r.id, r.property_type * 31 if r.id == 1 else r.property_type) for r in spark.read.parquet(path).collect()]
    spark.createDataFrame(renamed, "id long, property_type string").write.mode("overwrite").parquet(path)
    for _ in range(2):
        result = {r.table_name: r for r in rebuild_declared(spark, source, target).collect()}
    assert {t: r.loaded_rows + r.refused_rows for t, r in result.items()} == counts
    assert result["DimPropertyType"].refused_rows == sum(len(name) > 30 for _, name in renamed)
    apartments = spark.read.parquet(table_path(source, "DimApartment"))
    assert result["DimApartment"].refused_rows == apartments.where("property_type_id = 1").count() > 0
    refused = spark.read.parquet(table_path(target, REFUSALS))
    assert refused.select("table_name", "id").distinct().count() == sum(r.refused_rows for r in result.values())
    assert rental.warehouse_violations(spark, target).count() == 0
