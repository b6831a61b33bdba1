from pyspark.sql import functions as F

from starloom.plans import registry, rental
from starloom.plans.registry import REGISTRY_STAR


def table_rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_rental_warehouse_keys_hold(spark, small_tables, workdir):
    rental.rental_warehouse(spark, small_tables, workdir)
    violations = rental.warehouse_violations(spark, workdir)
    assert violations.where(F.col("rule") != "too_long").count() == 0


def test_staged_rows_have_the_declared_types(spark, small_tables):
    staged = registry.stage_registry(spark, small_tables)
    assert staged.schema == registry.REGISTRY_STAGED_SCHEMA
