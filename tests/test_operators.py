import datetime as dt

import pytest
from pyspark.sql import types as T
from starloom.operators.conform import (
    add_missing_columns,
    conform,
    drop_null_keys,
    normalize_decimal_comma,
    project,
    replace_cells,
    split_table,
    strip_apostrophes,
    union_sources,
)
from starloom.operators.dimensions import calendar_dimension
from starloom.operators.keys import lookup_date_key
from starloom.operators.star import groups_in_one_long, pack_ids, unpack_ids


def test_cell_fixes_on_whole_frames(spark):
    df = spark.createDataFrame([(".0", "O'NEIL", "1598,5", 7)], "a string, b string, c string, n int")
    out = normalize_decimal_comma(strip_apostrophes(replace_cells(df, {".0": ""})))
    assert tuple(out.first()) == ("", "ONEIL", "1598.5", 7)


def test_conform_types_text(spark):
    df = spark.createDataFrame([("12.0", "1.5", "x", 1.5)], "a string, b string, c string, d double")
    schema = T.StructType(
        [
            T.StructField("a", T.IntegerType()),
            T.StructField("b", T.DoubleType()),
            T.StructField("c", T.IntegerType()),
            T.StructField("d", T.IntegerType()),
            T.StructField("VIN", T.StringType()),
        ]
    )
    assert tuple(conform(df, schema).first()) == (12, 1.5, None, 1, None)
    assert "VIN" in add_missing_columns(df, schema).columns


def test_projection_split_and_union(spark):
    df = spark.createDataFrame([(1, "h", "x")], "host_id long, host_name string, name string")
    parts = split_table(df, {"hosts": ["host_id", "host_name"], "listings": ["host_id", "name"]})
    assert parts["hosts"].columns == ["host_id", "host_name"]
    with pytest.raises(ValueError):
        project(df, ["absent"])
    both = union_sources([parts["hosts"], parts["listings"]])
    assert both.count() == 2 and set(both.columns) == {"host_id", "host_name", "name"}


def test_drop_null_keys(spark):
    df = spark.createDataFrame([("a",), (None,)], "k string")
    assert drop_null_keys(df, ["k"]).count() == 1


def test_date_key_by_calendar_join(spark):
    cal = calendar_dimension(spark, dt.date(2012, 1, 1), dt.date(2040, 12, 31), id_col="ID", names=("DAY", "MONTH", "YEAR"))
    df = spark.createDataFrame([(dt.date(2011, 12, 31),), (dt.date(2012, 1, 1),), (None,)], "d date")
    out = lookup_date_key(df, cal, "d", "DATE_ID", id_col="ID", parts=("YEAR", "MONTH", "DAY"))
    assert [r.DATE_ID for r in out.collect()] == [1]


def test_unavailable_days_keep_null_availability(spark):
    from starloom.plans.rental import unavailable_days

    cal = spark.createDataFrame(
        [(1, "2016-01-04", "t"), (1, "2016-01-05", "f"), (1, "2016-01-06", None), (1, "2016-01-07", "T")],
        "listing_id long, date string, available string",
    )
    assert sorted(r.date for r in unavailable_days(cal).collect()) == ["2016-01-05", "2016-01-06", "2016-01-07"]


def test_unpadded_text_date_match(spark):
    from starloom.operators.keys import lookup_date_text_key

    cal = calendar_dimension(spark, dt.date(2008, 1, 1), dt.date(2016, 1, 1))
    hosts = spark.createDataFrame([("2011-08-11",), ("2011-11-11",), ("2011-8-11",)], "host_since string")
    out = lookup_date_text_key(hosts, cal, "host_since", "host_since_id")
    assert sorted(r.host_since for r in out.collect()) == ["2011-11-11", "2011-8-11"]
    ids = {r.host_since: r.host_since_id for r in out.collect()}
    assert ids["2011-11-11"] == (dt.date(2011, 11, 11) - dt.date(2008, 1, 1)).days + 1


def test_ids_come_back_from_one_long(spark):
    highest = {"a": 10, "b": 200_000, "c": 10_600, "d": 200_000, "e": 200_000, "f": 1}
    groups = groups_in_one_long(highest)
    assert [list(g) for g in groups] == [["a", "b", "c", "d"], ["e", "f"]]
    rows = [tuple(highest.values()), (1,) * 6, (None,) * 6, (None, 5, None, 200_000, 7, None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in highest))
    packed = pack_ids(df, groups)
    assert packed.columns == ["_sl_ids_0", "_sl_ids_1"]
    back = unpack_ids(packed, groups)
    assert back.dtypes == df.dtypes and [tuple(r) for r in back.collect()] == rows
