"""Staging of rental files whose column types are not declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.session import scratch_dir
from starloom.sources.csv import read_csv
from starloom.sources.inferred import column_types, typed
from starloom.sources.tables import replace_table, table_path


def stage_untyped_files(spark: SparkSession, files: dict[str, str], target: str | None = None) -> DataFrame:
    """Stages headered CSV files, by table name, with types inferred from all their cells.

    Each table replaces that of an earlier run.  Returns ``table_name, column_name, type, missing``, where ``missing`` counts
    the cells without a value.
    """
    target = target or scratch_dir(spark, "untyped-staging")
    report = []
    for table, path in files.items():
        cells = read_csv(spark, path, missing_tokens=None)
        types = column_types(cells)
        replace_table(typed(cells, types), table_path(target, table))
        report += [(table, *column) for column in types]
    return spark.createDataFrame(report, "table_name string, column_name string, type string, missing bigint")
