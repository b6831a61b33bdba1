import random

from pyspark.sql import functions as F
from starloom.operators.head import head_per_file


def test_head_matches_brute_force(spark):
    rng = random.Random(3)
    data = []
    for f, size in (("a", 30), ("b", 7), ("c", 300)):
        lines = rng.sample(range(2, 5000), size)
        data += [(f, line, f"{f}{line}") for line in lines]
    df = spark.createDataFrame(data, "src_file string, src_line long, v string")
    for n in (1, 20, 25, 299, 1000):
        got = sorted(tuple(r) for r in head_per_file(df, n, bucket=64).collect())
        want = []
        for f in ("a", "b", "c"):
            rows = sorted((r for r in data if r[0] == f), key=lambda r: r[1])[:n]
            want += rows
        assert got == sorted(want), n


def test_head_of_thirty_rows_capped_to_twenty(spark):
    df = spark.createDataFrame([("f", i + 2) for i in range(30)], "src_file string, src_line long")
    n = 25
    assert head_per_file(df, 10 * (n // 10)).count() == 20
