"""Reruns of the archive job on one folder equal a fresh run of the same input."""

import pytest

from starloom.plans.registry import REGISTRY_STAR, capped_rows, stage_registry
from starloom.sources.tables import table_path


def counts(frame):
    return {r.table_name: r.row_count for r in frame.collect()}


@pytest.mark.parametrize("n, kept", [(None, 30), (20, 20), (19, 10)])
def test_only_a_given_cap_cuts_rows(spark, n, kept):
    rows = spark.range(30).selectExpr("'a.csv' as src_file", "id + 2 as src_line")
    assert capped_rows(rows, n).count() == kept


def test_staging_replaces_itself_and_lists_refused_cells(spark, small_tables, workdir):
    first = stage_registry(spark, small_tables, target=workdir).count()
    assert stage_registry(spark, small_tables, target=workdir).count() == first
    refused = spark.read.parquet(table_path(workdir, "stg_reestr_quarantine"))
    cells = refused.where("column_name = 'CAPACITY' and reason = 'empty'").select("raw_value").distinct().collect()
    assert [r.raw_value for r in cells] == [".0"]
