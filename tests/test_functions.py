import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions import (
    date_text_key,
    null_if_missing,
    parse_date,
    parse_flag,
    parse_money,
    parse_percent,
    read_whole_number,
    registry_text_fix,
)
from starloom.functions.dates import ISO_DATE_FORMATS, day_number


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_money(spark):
    df = one_col(spark, ["$1,250,000.50", "$0.00", None, "$1,395.00"])
    assert [r[0] for r in df.select(parse_money(F.col("v"))).collect()] == [1250000.5, 0.0, None, 1395.0]


def test_money_junk_fails(spark):
    df = one_col(spark, ["free"])
    with pytest.raises(Exception, match="cannot read money"):
        df.select(parse_money(F.col("v"))).collect()
    assert df.select(parse_money(F.col("v"), strict=False)).first()[0] is None


def test_percent_and_flags(spark):
    df = one_col(spark, ["96%", "0%", None])
    assert [r[0] for r in df.select(parse_percent(F.col("v"))).collect()] == [96.0, 0.0, None]
    flags = one_col(spark, ["t", "f", "T", None])
    assert [r[0] for r in flags.select(parse_flag(F.col("v"))).collect()] == [1, 0, 0, 0]


def test_missing_tokens(spark):
    df = one_col(spark, ["N/A", "NA", "null", "", "NaN", "n/a", "value", " N/A", "na"])
    out = [r[0] for r in df.select(null_if_missing(F.col("v"))).collect()]
    assert out == [None, None, None, None, None, None, "value", " N/A", "na"]


def test_registry_text_fix(spark):
    df = one_col(spark, [".0", "12.0", "O'NEIL", "1598,5", "A, B", None, "'.0"])
    out = [r[0] for r in df.select(registry_text_fix(F.col("v"))).collect()]
    assert out == ["", "12.0", "ONEIL", "1598.5", "A. B", None, ".0"]


def test_whole_numbers(spark):
    df = one_col(spark, ["12290", "12290.0", "2008.5", "20x8", "", None, "99999999999", "-3"])
    out = [r[0] for r in df.select(read_whole_number(F.col("v"))).collect()]
    assert out == [12290, 12290, None, None, None, None, None, -3]
    big = one_col(spark, ["20160104002432"])
    assert big.select(read_whole_number(F.col("v"), "bigint")).first()[0] == 20160104002432


def test_registry_dates(spark):
    df = one_col(spark, ["03.02.2021", "01.01.22", "2021-12-31", "31.02.2021", "00.00.0000", "3.2.2021", None, "x"])
    out = [r[0] for r in df.select(parse_date(F.col("v"))).collect()]
    assert out == [dt.date(2021, 2, 3), dt.date(2022, 1, 1), dt.date(2021, 12, 31), None, None, None, None, None]


def test_iso_only(spark):
    df = one_col(spark, ["2011-08-11", "11.08.2011"])
    out = [r[0] for r in df.select(parse_date(F.col("v"), ISO_DATE_FORMATS)).collect()]
    assert out == [dt.date(2011, 8, 11), None]


def test_unpadded_text_key(spark):
    df = spark.createDataFrame([(2011, 8, 3), (2011, 11, 11)], "y int, m int, d int")
    out = [r[0] for r in df.select(date_text_key(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert out == ["2011-8-3", "2011-11-11"]


def test_day_number(spark):
    df = spark.createDataFrame(
        [(dt.date(2011, 12, 31),), (dt.date(2012, 1, 1),), (None,), (dt.date(2040, 12, 31),)], "d date"
    )
    start, end = dt.date(2012, 1, 1), dt.date(2040, 12, 31)
    out = [r[0] for r in df.select(day_number(F.col("d"), start, end)).collect()]
    assert out == [None, 1, None, 10593]
