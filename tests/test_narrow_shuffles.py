"""Whole lines stay in the tasks that read them."""

import re
from pathlib import Path

import pytest

from starloom.operators.profiling import repeated_lines
from starloom.plans.registry_loads import write_registry_files
from starloom.sources.csv_records import read_numbered_csv


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_lines_are_found_by_their_digest(spark, no_broadcast):
    rows = [("f", 1, "a", None), ("f", 2, None, "a"), ("f", 3, "a", None), ("g", 4, "a", None), ("f", 5, "", None), ("f", 6, None, None), ("f", 7, "a", None), ("f", 8, None, None)]
    found = repeated_lines(spark.createDataFrame(rows, "src_file string, src_line long, a string, b string"), ["a", "b"])
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan(found))) == {"_sl_digest"}
    assert sorted(map(tuple, found.collect())) == [("f", 3, 1), ("f", 7, 1), ("f", 8, 6)]


def test_records_without_line_breaks_are_not_shuffled(spark, no_broadcast, workdir):
    rows = [("f", i, f"x;{i}") for i in range(50)]
    write_registry_files(spark.createDataFrame(rows, "src_file string, src_line long, a string"), workdir)
    records = read_numbered_csv(spark, workdir)
    assert "SortMergeJoin" not in plan(records)
    assert sorted((r.record_no, r.a) for r in records.collect()) == [(i + 1, f"x;{i}") for i in range(50)]


def test_yearly_files_are_compressed(spark, workdir):
    write_registry_files(spark.createDataFrame([("f", 1, "x")], "src_file string, src_line long, a string"), workdir)
    assert [p.suffixes[-2:] for p in Path(workdir).rglob("part-*")] == [[".csv", ".gz"]]
