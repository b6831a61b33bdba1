"""Delimited text files read in parallel, each record with its position in its file.

Spark splits a text file into blocks and reads them in any order, so a record does not
know how many stand before it.  Here each block's lines are counted first; running sums over the
blocks, a few numbers each, then give every line its place.  A quoted cell may hold line breaks: a line
starts a record only if the quotes before it are balanced, which running sums tell as well.
No task ever holds a whole file.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import null_if_missing
from starloom.session import scratch_dir

#: Lines that are ranked together where a file has quoted line breaks or blank lines.
LINES_TOGETHER = 1 << 16

_CELL_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "maxColumns": "20480",
}


def _numbered_lines(spark: SparkSession, path: str, file_col: str) -> DataFrame:
    """Every line with its file, part and place in the part from 0, stored once.

    ``flips`` tells whether the line holds an odd number of quotes, and ``blank`` whether it is empty.
    """
    root = scratch_dir(spark, "csv-lines")
    value = F.col("value")
    spark.read.option("lineSep", "\n").text(path).select(
        F.col(file_col).cast("string").alias("file"),
        F.col("_metadata.file_name").alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        (F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))).alias("quotes"),
        value.isin("", "\r").alias("blank"),
        "value",
    ).write.option("compression", "zstd").parquet(root)
    lines = spark.read.parquet(root).withColumn("flips", F.col("quotes") % 2 == 1)
    # One row for each block; its lines have neighbouring ids, in order.
    blocks = lines.groupBy("file", "part", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"), F.max(F.col("flips") | F.col("blank")).alias("odd"))
    part = Window.partitionBy("file", "part")
    before = F.sum("n").over(part.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("file", "part", "block", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.max("odd").over(part).alias("odd"))
    return lines.join(F.broadcast(blocks), ["file", "part", "block"]).select("file", "part", (F.col("id") + F.col("shift")).alias("line"), "flips", "blank", "odd", "value")


def _joined_records(lines: DataFrame) -> DataFrame:
    """``file, part, place, record`` of parts in which a record may take several lines."""
    chunk = F.floor(F.col("line") / LINES_TOGETHER)
    within = Window.partitionBy("file", "part", "chunk").orderBy("line")
    odd_before = F.coalesce(F.sum(F.col("flips").cast("long")).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    told = lines.withColumn("chunk", chunk).withColumn("inside", odd_before)
    # Whether a chunk starts inside a quoted cell is not known yet, so record starts are counted for both cases.
    starts = [((F.col("inside") == side) & ~F.col("blank")).cast("long") for side in (0, 1)]
    told = told.withColumns({f"starts_{side}": F.sum(start).over(within) for side, start in enumerate(starts)})
    chunks = told.groupBy("file", "part", "chunk").agg(F.sum(F.col("flips").cast("long")).alias("flipped"), F.max("starts_0").alias("n_0"), F.max("starts_1").alias("n_1"))
    earlier = Window.partitionBy("file", "part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("side", F.coalesce(F.sum("flipped").over(earlier), F.lit(0)) % 2)
    n = F.when(F.col("side") == 0, F.col("n_0")).otherwise(F.col("n_1"))
    chunks = chunks.withColumn("n", n).select("file", "part", "chunk", "side", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = told.join(chunks, ["file", "part", "chunk"])
    started = F.when(F.col("side") == 0, F.col("starts_0")).otherwise(F.col("starts_1"))
    between = F.col("blank") & (F.col("inside") == F.col("side"))
    pieces = placed.where(~between).select("file", "part", (F.col("before") + started - 1).alias("place"), F.struct("line", "value").alias("piece"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list("piece")), lambda p: p["value"]), "\n")
    return pieces.groupBy("file", "part", "place").agg(text.alias("record"))


def read_numbered_csv(spark: SparkSession, path: str, file_col: str = "src_file", sep: str = ";", first: int | None = None) -> DataFrame:
    """Records of headered files with ``record_no``, their position from 1 within their file.

    ``path`` holds a folder ``<file_col>=<name>`` for each file, at any depth, which may consist of several
    parts in the order of their names, each with a header of its own.  Headers may differ between
    files: columns are aligned by name, and one that a file lacks is NULL there.  Cells are text, and
    an empty one is NULL; a quoted cell may hold separators, quotes and line breaks.  Blank lines between records are no
    records.  With ``first``, only that many records of each file are returned.  How the files are
    split for reading changes nothing.
    """
    lines = _numbered_lines(spark, path, file_col)
    plain = lines.where(~F.col("odd")).select("file", "part", F.col("line").alias("place"), F.col("value").alias("record"))
    root = scratch_dir(spark, "csv-records")
    _joined_records(lines.where("odd")).write.parquet(root)
    records = plain.unionByName(spark.read.parquet(root))
    ending = F.col("record").endswith("\r")
    records = records.withColumn("record", F.when(ending, F.expr("substr(record, 1, length(record) - 1)")).otherwise(F.col("record")))
    # One row for each part of a file.
    parts = records.groupBy("file", "part").agg(F.count(F.lit(1)).alias("n"), F.max(F.when(F.col("place") == 0, F.col("record"))).alias("header"))
    by_name = Window.partitionBy("file").orderBy(F.length("part"), "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "part", "header", F.coalesce(F.sum(F.col("n") - 1).over(by_name), F.lit(0)).alias("before"))
    headers = sorted(row.header for row in parts.select("header").distinct().collect())
    numbered = records.where("place > 0").join(F.broadcast(parts), ["file", "part"]).withColumn("record_no", F.col("before") + F.col("place"))
    if first is not None:
        numbered = numbered.where(F.col("record_no") <= first)
    out = None
    for header in headers:
        names = next(csv.reader([header.removeprefix("﻿")], delimiter=sep))
        schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
        cells = F.from_csv("record", F.lit(schema), {**_CELL_OPTIONS, "sep": sep}).alias("cells")
        rows = numbered.where(F.col("header") == header).select(F.col("file").alias(file_col), "record_no", cells)
        rows = rows.select(file_col, "record_no", *[null_if_missing(F.col("cells").getField(name), [""]).alias(name) for name in names])
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    if out is None:
        raise FileNotFoundError(f"no headered file under {path}")
    return out
