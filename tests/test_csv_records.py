import csv
import io
import os
import random

import pytest

from starloom.sources import csv_records
from starloom.sources.csv_records import read_numbered_csv

NAMES = ["a", "b c", "d"]


def written(rows, names, end, quoting=csv.QUOTE_MINIMAL):
    held = io.StringIO()
    csv.writer(held, delimiter=";", lineterminator=end, quoting=quoting).writerows([names, *rows])
    return held.getvalue()


def save(root, file, parts):
    os.makedirs(f"{root}/src_file={file}")
    for name, text in parts.items():
        with open(f"{root}/src_file={file}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)


@pytest.mark.parametrize("together", [3, 1 << 16])
def test_positions_equal_those_of_a_sequential_reader(spark, workdir, monkeypatch, together):
    monkeypatch.setattr(csv_records, "LINES_TOGETHER", together)
    draw = random.Random(together)
    pieces = ["x", "é;", '"', "\n", "\n\n", "\r\n", " ", "12", ";", '""', "'", "end"]

    def cell():
        return "".join(draw.choices(pieces, k=draw.randrange(6)))

    tricky = [[f"r{i}", cell(), cell()] for i in range(150)]
    simple = [[f"s{i}", str(i), ""] for i in range(300)]
    save(workdir, "tricky.csv", {"part-2.csv": written(tricky[:60], NAMES, "\n"), "part-10.csv": written(tricky[60:], NAMES, "\r\n")})
    save(workdir, "simple.csv", {"all.csv": written(simple, ["d", "a", "x"], "\r\n")})
    save(workdir, "blank.csv", {"all.csv": "a;d\n\n1;2\n\n\n3;4"})
    save(workdir, "empty.csv", {"all.csv": "a;d\n"})
    expected = {("tricky.csv", i + 1): (*row, None) for i, row in enumerate(tricky)}
    expected |= {("simple.csv", i + 1): (row[1], None, row[0], row[2]) for i, row in enumerate(simple)}
    expected |= {("blank.csv", 1): ("1", None, "2", None), ("blank.csv", 2): ("3", None, "4", None)}
    expected = {key: tuple(v or None for v in row) for key, row in expected.items()}
    for size in ("1500b", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = read_numbered_csv(spark, workdir).select("src_file", "record_no", *NAMES, "x").collect()
            head = read_numbered_csv(spark, workdir, first=7).select("src_file", "record_no", *NAMES, "x").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert len(rows) == len(expected)
        assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == expected
        assert sorted((r[0], r[1]) for r in head) == sorted(key for key in expected if key[1] <= 7)
