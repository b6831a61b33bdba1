"""First rows per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import DEFAULT_BROADCAST_ROWS

# Width of a line-number range counted as one unit when locating the cut.
DEFAULT_LINE_BUCKET = 1 << 16

_NO_CUT = 2**63 - 1


def file_cutoffs(
    df: DataFrame,
    n: int,
    file_col: str = "src_file",
    line_col: str = "src_line",
    bucket: int = DEFAULT_LINE_BUCKET,
) -> DataFrame:
    """One row per file: the largest line number among its first ``n`` rows.

    Only ``file_col`` and ``line_col`` are read.  Rows are counted per (file,
    range of ``bucket`` line numbers) with partial aggregation; a running sum
    over that small table finds, per file, the single range that holds the
    n-th row, and only rows of that range are ranked (a range holds at most
    ``bucket`` distinct lines).  Files with at most ``n`` rows get no cut.
    """
    keys = df.select(
        F.col(file_col).alias("_sl_f"),
        F.col(line_col).alias("_sl_l"),
        F.floor(F.col(line_col) / F.lit(bucket)).cast("long").alias("_sl_b"),
    )
    counts = keys.groupBy("_sl_f", "_sl_b").agg(F.count(F.lit(1)).alias("_sl_c"))
    upto = F.sum("_sl_c").over(
        Window.partitionBy("_sl_f").orderBy("_sl_b").rowsBetween(Window.unboundedPreceding, 0)
    )
    ranged = counts.withColumn("_sl_upto", upto).withColumn(
        "_sl_before", F.col("_sl_upto") - F.col("_sl_c")
    )
    boundary = ranged.where((F.col("_sl_before") < n) & (F.col("_sl_upto") >= n)).select(
        "_sl_f", "_sl_b", (F.lit(n) - F.col("_sl_before")).alias("_sl_quota")
    )
    ranked = keys.join(boundary, ["_sl_f", "_sl_b"]).withColumn(
        "_sl_rank", F.row_number().over(Window.partitionBy("_sl_f").orderBy("_sl_l"))
    )
    cut = ranked.where(F.col("_sl_rank") == F.col("_sl_quota")).select(
        "_sl_f", F.col("_sl_l").alias("_sl_cut")
    )
    files = counts.select("_sl_f").distinct()
    return files.join(cut, "_sl_f", "left").select(
        "_sl_f", F.coalesce(F.col("_sl_cut"), F.lit(_NO_CUT)).alias("_sl_cut")
    )


def head_per_file(
    df: DataFrame,
    n: int,
    file_col: str = "src_file",
    line_col: str = "src_line",
    bucket: int = DEFAULT_LINE_BUCKET,
) -> DataFrame:
    """Keep, per file, the ``n`` rows with the smallest line numbers.

    Line numbers are unique within a file.  No task ever sees a whole file:
    the cut is located on line numbers alone (``file_cutoffs``), and the rows
    then pass one join against a table with one row per file.  A first,
    cheap aggregation over the file column alone tells how many files there
    are and how long the longest is.  If none is longer than ``n``, the rows
    pass through untouched; if the files are few enough, their cuts are
    broadcast and no row is shuffled.
    """
    if n <= 0:
        return df.limit(0)
    files, longest = df.groupBy(file_col).count().agg(F.count(F.lit(1)), F.max("count")).first()
    if (longest or 0) <= n:
        return df
    cuts = file_cutoffs(df, n, file_col, line_col, bucket)
    if files <= DEFAULT_BROADCAST_ROWS:
        cuts = F.broadcast(cuts)
    return df.join(cuts, F.col(file_col) == F.col("_sl_f")).where(
        F.col(line_col) <= F.col("_sl_cut")
    ).drop("_sl_f", "_sl_cut")
