"""Stored tables."""

from pathlib import Path

from pyspark.sql import functions as F

from starloom.session import spread
from starloom.sources.tables import replace_table, unsorted_partitions


def test_replaced_tables_are_stored_with_zstandard(spark, workdir):
    replace_table(spark.range(5), f"{workdir}/numbers")
    assert {p.suffixes[-2] for p in Path(f"{workdir}/numbers").glob("part-*.parquet")} == {".zstd"}
    assert spark.read.parquet(f"{workdir}/numbers").count() == 5


def test_partitioned_tables_are_written_without_sorting_rows(spark, workdir):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    rows = spark.range(60).selectExpr("id", "id % 20 AS part")
    replace_table(rows, f"{workdir}/t", ["part"])
    assert sorted(map(tuple, spark.read.parquet(f"{workdir}/t").collect())) == [(i, i % 20) for i in range(60)]
    spark.sql(f"CREATE TABLE parted (id LONG, part LONG) USING parquet PARTITIONED BY (part) LOCATION '{workdir}/parted'")
    load = "EXPLAIN INSERT INTO parted SELECT id, id % 20 FROM range(60)"
    with unsorted_partitions(spark):
        assert "Sort" not in spark.sql(load).first()[0]
    assert "Sort" in spark.sql(load).first()[0]
    spark.sql("DROP TABLE parted")
    assert spark.conf.get(key) == before


def test_rows_are_spread_evenly_without_sorting_them(spark):
    rows = spark.range(4000, numPartitions=1).selectExpr("'a' AS same", "id")
    dealt = spread(rows)
    cores = spark.sparkContext.defaultParallelism
    assert "RoundRobin" not in dealt._jdf.queryExecution().executedPlan().toString()
    assert dealt.columns == ["same", "id"]
    sizes = dealt.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == cores and max(n for _, n in sizes) < 1.5 * 4000 / cores
    assert dealt.distinct().count() == 4000
