"""What comparable listings nearby charge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.nearest import nearest_on_sphere
from starloom.plans.rental import clean_listings, read_listings
from starloom.plans.rental_reports import latest_listings
from starloom.session import scratch_dir


def comparable_prices(listings: DataFrame, k: int = 10) -> DataFrame:
    """``id, price, comparables, comparable_price`` for each of ``listings``, whose ids are distinct.

    Comparable are the ``k`` nearest other listings with a price, the same room type and room for as many guests.
    ``comparable_price`` is the median of their prices.  A listing's own price plays no part in it.
    """
    priced = listings.where("price is not null")
    near = nearest_on_sphere(listings, priced, k, within=("room_type", "accommodates"))
    found = near.groupBy(F.col("query_id").alias("id")).agg(F.count(F.lit(1)).cast("int").alias("comparables"), F.median("price").alias("comparable_price"))
    return listings.join(found, "id", "left").select("id", "price", F.coalesce("comparables", F.lit(0)).alias("comparables"), "comparable_price")


def listing_comparables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's price beside the median price of its ten nearest comparable listings."""
    held = scratch_dir(spark, "latest-listings")
    columns = ("room_type", "accommodates", "latitude", "longitude", "price")
    latest_listings(clean_listings(read_listings(spark, tables_dir)), *columns).write.parquet(held)
    return comparable_prices(spark.read.parquet(held))
