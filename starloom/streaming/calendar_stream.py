"""Streaming calendar staging: unavailable days from calendar rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.rental import unavailable_days

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("available", T.StringType()),
        T.StructField("price", T.StringType()),
    ]
)


def stage_calendar_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start writing the unavailable days of calendar files landing in ``landing``.

    A stateless filter into Spark's file sink, whose commit log together with
    the checkpoint gives exactly-once output across stops and restarts.
    """
    reader = spark.readStream.schema(CALENDAR_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    days = unavailable_days(reader.parquet(landing))
    return (
        days.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )


def read_calendar_staging(spark: SparkSession, target: str) -> DataFrame:
    """The rows the file sink committed (files of failed attempts are ignored)."""
    return spark.read.parquet(target)
