import random

from pyspark.sql import functions as F

from starloom.operators.dimensions import calendar_dimension, composite_dimension, folded_dimension
from starloom.operators.keys import assign_ids, lookup_key, number_rows


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def make_rows(spark, n=3000, seed=7):
    rng = random.Random(seed)
    data = [
        (rng.choice(["a", "b", None, "c "]), rng.choice([1.5, None, 2.0]), rng.randint(0, 40))
        for _ in range(n)
    ]
    return spark.createDataFrame(data, "k string, x double, y int")


def test_ids_dense_and_in_key_order(spark):
    df = make_rows(spark).distinct()
    out = assign_ids(df, unique=True).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, len(ids) + 1))
    ordered = sorted(out, key=lambda r: r.id)
    keys = [(r.k is not None, r.k or "", r.x is not None, r.x or 0, r.y) for r in ordered]
    assert keys == sorted(keys)


def test_large_path_matches_small_path(spark):
    df = make_rows(spark).distinct()
    small = rows_of(assign_ids(df, unique=True))
    large = rows_of(assign_ids(df.repartition(5), unique=True, small_rows=0))
    assert small == large


def test_copies_get_consecutive_ids_on_every_path(spark):
    df = make_rows(spark)
    small = rows_of(assign_ids(df))
    large = rows_of(assign_ids(df.repartition(7), small_rows=0))
    chunked = rows_of(assign_ids(df.repartition(3), small_rows=0, chunk_rows=5))
    assert small == large == chunked
    assert [r[0] for r in small] == list(range(1, df.count() + 1))


def test_hot_copy_group_is_split(spark):
    hot = spark.range(0, 5000).select(F.lit("same").alias("k"))
    out = assign_ids(hot, small_rows=0, chunk_rows=300)
    assert sorted(r.id for r in out.collect()) == list(range(1, 5001))


def test_start_offset(spark):
    df = spark.createDataFrame([("x",), ("y",)], "k string")
    assert rows_of(assign_ids(df, start=11, unique=True)) == [(11, "x"), (12, "y")]


def test_composite_dimension_keeps_null_members(spark):
    df = spark.createDataFrame([(None, "x"), ("x", None), (None, "x"), (None, None)], "a string, b string")
    dim = composite_dimension(df, ["a", "b"])
    assert rows_of(dim) == [(1, None, None), (2, None, "x"), (3, "x", None)]


def test_null_safe_lookup_matches_each_member_once(spark):
    df = spark.createDataFrame([(None, "x"), ("x", None)], "a string, b string")
    dim = composite_dimension(df, ["a", "b"])
    out = lookup_key(df, dim, ["a", "b"], "AB_ID", null_safe=True)
    assert sorted(r.AB_ID for r in out.collect()) == [1, 2]


def test_plain_lookup_drops_null(spark):
    df = spark.createDataFrame([("Private room",), (None,)], "room_type string")
    dim = spark.createDataFrame([(1, "Private room")], "id long, room_type string")
    out = lookup_key(df, dim, ["room_type"], "room_type_id", id_col="id")
    assert out.count() == 1


def test_calendar(spark):
    import datetime as dt

    cal = calendar_dimension(spark, dt.date(2008, 1, 1), dt.date(2016, 1, 1))
    rows = cal.orderBy("id").collect()
    assert len(rows) == 2923
    assert tuple(rows[0]) == (1, 1, 1, 2008) and tuple(rows[-1]) == (2923, 1, 1, 2016)


def test_folded_dimension(spark):
    df = spark.createDataFrame(
        [("BERVEL", "m"), ("bervel", "M"), ("Bervel ", "m "), (" BERVEL", "m"), (None, None)],
        "BRAND string, MODEL string",
    )
    dim = folded_dimension(df, ["BRAND", "MODEL"])
    assert rows_of(dim.where(F.col("BRAND").isNotNull())) == [(2, " BERVEL", "m"), (3, "BERVEL", "M")]
    assert dim.where(F.col("BRAND").isNull()).first().ID == 1


def test_rows_are_numbered_by_their_key_alone(spark):
    df = make_rows(spark).distinct().withColumn("note", F.concat_ws("-", "k", "y"))
    df = df.unionByName(spark.createDataFrame([("hot", 0.0, 0, "copy")] * 900, df.schema))
    small = rows_of(number_rows(df, ["y", "k", "x"]))
    large = rows_of(number_rows(df.repartition(6), ["y", "k", "x"], small_rows=0))
    assert small == large
    assert [r[0] for r in small] == list(range(1, df.count() + 1))
