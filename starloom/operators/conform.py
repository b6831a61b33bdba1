"""Projection, splitting and conforming rows to a declared schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.numbers import read_number, read_whole_number


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail when any named column is absent; a missing column is never filled silently."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in input: {', '.join(missing)}")


def project(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Select columns, or ``{output: input}`` pairs, failing on an absent input."""
    pairs = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    require_columns(df, list(pairs.values()))
    return df.select(*[F.col(src).alias(out) for out, src in pairs.items()])


def split_table(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
    """One projection per named group of columns; rows and repeats are kept."""
    return {name: project(df, cols) for name, cols in groups.items()}


def add_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add each declared column the input lacks, as all-NULL of its declared type."""
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in df.columns]
    return df.select("*", *extra) if extra else df


def conform_column(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert one column to a declared type, giving NULL where text cannot be read.

    Text goes through a number check first, so ``'12.0'`` becomes 12 for an
    integer column; doubles to integers truncate toward zero (1.5 gives 1).
    """
    if source == target:
        return col
    text = isinstance(source, T.StringType)
    if isinstance(target, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        if text:
            wide = "bigint" if isinstance(target, T.LongType) else "int"
            return read_whole_number(col, wide).cast(target)
        return col.try_cast(target)
    if isinstance(target, (T.DoubleType, T.FloatType)):
        return read_number(col).cast(target) if text else col.try_cast(target)
    if isinstance(target, T.BooleanType) and not text:
        return col.try_cast(target)
    return col.try_cast(target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows with exactly the declared columns, in order and of the declared types."""
    df = add_missing_columns(df, schema)
    types = {f.name: f.dataType for f in df.schema}
    return df.select(
        *[conform_column(F.col(f.name), types[f.name], f.dataType).alias(f.name) for f in schema]
    )


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose lookup columns are all non-NULL."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; a column some inputs lack is NULL for their rows."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def _text_columns(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    if columns is not None:
        return list(columns)
    return [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]


def replace_cells(
    df: DataFrame, mapping: Mapping[str, str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace cells that equal a key of ``mapping`` exactly (``'.0'`` but not ``'12.0'``)."""
    from starloom.functions.text import replace_whole_cell

    targets = set(_text_columns(df, columns))

    def fixed(c: str) -> Column:
        col = F.col(c)
        for old, new in mapping.items():
            col = replace_whole_cell(col, old, new)
        return col.alias(c)

    return df.select(*[fixed(c) if c in targets else F.col(c) for c in df.columns])


def strip_apostrophes(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Delete every apostrophe from the text columns (all of them by default)."""
    from starloom.functions.text import delete_chars

    targets = set(_text_columns(df, columns))
    return df.select(
        *[delete_chars(F.col(c), "'").alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def normalize_decimal_comma(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn every comma into a dot in the text columns, free text included."""
    from starloom.functions.text import swap_char

    targets = set(_text_columns(df, columns))
    return df.select(
        *[swap_char(F.col(c), ",", ".").alias(c) if c in targets else F.col(c) for c in df.columns]
    )
