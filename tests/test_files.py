import io
import zipfile

import pytest
from pyspark.sql import functions as F

from starloom.sources.archives import decode_zipped_csv, split_archive_records
from starloom.sources.csv import read_csv, read_csv_columns, read_delimited_layouts, write_csv


def test_csv_round_trip_keeps_text(spark, workdir):
    # Made-up text with separators, quotes, line breaks and edge spaces.
    rows = [
        (1, 'Hi, I am "Ann".\nWelcome', "  padded  ", 1.25),
        (2, "N/A", "", None),
        (3, "Zoë's „flat“ — ★", None, -0.5),
    ]
    df = spark.createDataFrame(rows, "id long, about string, note string, x double")
    write_csv(df, f"{workdir}/t")
    back = read_csv(spark, f"{workdir}/t", schema=df.schema)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [
        (1, 'Hi, I am "Ann".\nWelcome', "  padded  ", 1.25),
        (2, None, None, None),
        (3, "Zoë's „flat“ — ★", None, -0.5),
    ]


def test_absent_column_is_an_error(spark, workdir):
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    write_csv(df, f"{workdir}/t")
    with pytest.raises(ValueError, match="not in input"):
        read_csv_columns(spark, f"{workdir}/t", ["id", "missing"])


def test_layouts_align_by_name(spark, workdir):
    a = spark.createDataFrame([("1", "x", "v1")], "k string, a string, VIN string")
    b = spark.createDataFrame([("y", "2")], "a string, k string")
    write_csv(a, f"{workdir}/a", sep=";")
    write_csv(b, f"{workdir}/b", sep=";")
    out = read_delimited_layouts(spark, [f"{workdir}/a", f"{workdir}/b"], sep=";")
    got = sorted(tuple(r) for r in out.select("k", "a", "VIN").collect())
    assert got == [("1", "x", "v1"), ("2", "y", None)]


def _zip(member: str, text: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(member, text.encode("utf-8"))
    return buf.getvalue()


def test_archives_decode_by_header_and_quarantine(spark):
    good = _zip("tz_reg_2021.csv", 'A;VIN;B\r\n1;V1;"x;y"\r\n2;;z\r\n')
    old = _zip("tz_reg_2020.csv", "B;A\r\nq;9\r\n")
    broken = good[: len(good) // 2]
    archives = spark.createDataFrame(
        [("/l/good.zip", good), ("/l/old.zip", old), ("/l/broken.zip", broken)],
        "path string, content binary",
    )
    decoded = decode_zipped_csv(archives, ["A", "B", "VIN"])
    records, quarantine = split_archive_records(decoded)
    got = sorted(tuple(r) for r in records.collect())
    assert got == [
        ("/l/good.zip", 2, "1", "x;y", "V1"),
        ("/l/good.zip", 3, "2", "z", None),
        ("/l/old.zip", 2, "9", "q", None),
    ]
    assert [r.path for r in quarantine.collect()] == ["/l/broken.zip"]


def test_stored_archives(spark, tables):
    from starloom.plans.registry_loads import read_registry_archives

    rows = read_registry_archives(spark, tables)
    assert rows.count() > 0
    assert rows.where(F.col("line") < 2).count() == 0
