"""Registrations that arrive while the star is in use."""

from pyspark.sql import functions as F
from starloom.plans.registry import REGISTRY_STAR, read_staging, write_staging
from starloom.streaming.registry_stream import REGISTRY_LANDING_SCHEMA


def lines(spark, first, last):
    """Registrations made up for these tests."""
    i = F.col("id")
    cells = {"src_file": F.lit("a.csv"), "src_line": i, "D_REG": F.lit("2020-02-03"), "VIN": F.concat(F.lit("V"), i % 7), "BRAND": F.when(i % 3 > 0, F.lit("B")), "N_REG_NEW": i.cast("string")}
    fields = [cells.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in REGISTRY_LANDING_SCHEMA]
    return spark.range(first, last).select(*fields)


def test_staging_keeps_a_file_name_that_looks_like_a_number(spark, workdir):
    staging, _ = write_staging(lines(spark, 0, 5).withColumn("src_file", F.lit("2020")), workdir)
    assert {r.src_file for r in read_staging(spark, staging).collect()} == {"2020"}
