"""Streaming registry loads: staging rows as files arrive, and a fact fed by the stream.

Both jobs are Structured Streaming queries over a landing folder.  Progress
lives in the query's checkpoint; each micro-batch is written idempotently
under its batch id, so a batch replayed after a failure replaces its own
output instead of adding a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.star import StarSpec
from starloom.plans.registry import (
    REGISTRY_COLUMNS,
    REGISTRY_STAR,
    align_registry,
    stage_rows_with_rejects,
)
from starloom.sources.tables import table_path

# The yearly files' rows as they land: every cell is text.
REGISTRY_LANDING_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("src_line", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in REGISTRY_COLUMNS]
)


def registry_landing_stream(
    spark: SparkSession, landing: str, files_per_batch: int | None = None
) -> DataFrame:
    """Registry rows from Parquet files arriving in ``landing``, aligned by column name."""
    reader = spark.readStream.schema(REGISTRY_LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return align_registry(reader.parquet(landing))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def stage_registry_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start staging registry rows from ``landing`` until everything there is consumed.

    Rows are cleaned and typed exactly as in batch staging, with no row cap.
    Each micro-batch writes its staged rows to ``<target>/stg_reestr`` and its
    unreadable cells to ``<target>/stg_reestr_quarantine``, both under
    ``batch=<id>``; a replayed batch overwrites its own folders.
    """
    staged_path = table_path(target, "stg_reestr")
    quarantine_path = table_path(target, "stg_reestr_quarantine")

    def load(batch: DataFrame, batch_id: int) -> None:
        staged = stage_rows_with_rejects(batch)
        _write_batch(staged, staged_path, batch_id)
        cells = (
            spark.read.parquet(f"{staged_path}/batch={batch_id}")
            .where(F.size("rejected_cells") > 0)
            .select("src_file", "src_line", F.explode("rejected_cells").alias("_sl_cell"))
            .select("src_file", "src_line", "_sl_cell.column_name", "_sl_cell.raw_value")
        )
        _write_batch(cells, quarantine_path, batch_id)

    stream = registry_landing_stream(spark, landing, files_per_batch)
    return (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_stream_staging(spark: SparkSession, target: str) -> DataFrame:
    """All rows staged by the stream so far, without batch bookkeeping."""
    return spark.read.parquet(table_path(target, "stg_reestr")).drop("batch", "rejected_cells")
