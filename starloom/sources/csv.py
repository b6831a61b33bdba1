"""Delimited text files: reading with missing-value tokens, writing that reads back intact."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import MISSING_TOKENS, null_if_missing
from starloom.operators.conform import conform_column, require_columns

# Reader options for files with free text: quoted fields may hold the
# separator, doubled quotes and line breaks, and spaces inside values count.
_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

# The writer trims spaces by default; these options keep every value as is
# and quote where needed, so the reader above gets back the same text.
_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    sep: str = ",",
    missing_tokens: Iterable[str] | None = MISSING_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read headered delimited text as strings, map missing tokens to NULL, then type.

    Every cell is read as text first, so tokens such as ``N/A`` are seen
    before any conversion; with ``schema`` the columns are then converted to
    the declared types by name.  Columns the header lacks are an error.

    ``multi_line`` keeps quoted line breaks inside one record, but then a
    file is read by a single task; files known to hold no line breaks inside
    fields can pass ``False`` so large files split across tasks.
    """
    raw = (
        spark.read.options(**_READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("sep", sep)
        .csv(path)
    )
    names = raw.columns
    if schema is not None:
        require_columns_names(names, [f.name for f in schema])
    tokens = list(missing_tokens) if missing_tokens is not None else None
    cleaned = raw.select(
        *[(null_if_missing(F.col(n), tokens) if tokens is not None else F.col(n)).alias(n) for n in names]
    )
    if schema is None:
        return cleaned
    return cleaned.select(
        *[conform_column(F.col(f.name), T.StringType(), f.dataType).alias(f.name) for f in schema]
    )


def require_columns_names(present: Sequence[str], wanted: Sequence[str]) -> None:
    missing = [c for c in wanted if c not in present]
    if missing:
        raise ValueError(f"columns not in file header: {', '.join(missing)}")


def read_csv_columns(
    spark: SparkSession, path: str, columns: Sequence[str], sep: str = ","
) -> DataFrame:
    """Only the named columns, in file order, as text after token mapping; an absent one is an error."""
    df = read_csv(spark, path, sep=sep)
    require_columns(df, columns)
    return df.select(*[c for c in df.columns if c in columns])


def read_delimited_layouts(
    spark: SparkSession,
    layouts: Sequence[str | Sequence[str]],
    sep: str = ";",
    missing_tokens: Iterable[str] | None = ("",),
    multi_line: bool = True,
) -> DataFrame:
    """Read files whose headers differ and align them by column name.

    Each entry of ``layouts`` is a path (or paths) sharing one header.  Each
    layout is read on its own, because one reader over mixed headers would
    align columns by position; the results are unioned by name with NULL for
    a column a layout lacks.
    """
    frames = [
        read_csv(spark, paths, sep=sep, missing_tokens=missing_tokens, multi_line=multi_line)
        for paths in layouts
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    partition_by: Sequence[str] | None = None,
    compression: str = "none",
) -> None:
    """Write headered delimited text without an index column, replacing ``path``.

    Readers recognise ``compression``, such as ``gzip``, by the names of the files.
    """
    writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS).option("sep", sep).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
