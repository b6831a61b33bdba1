"""Dimension builders: keyed lookups, keyed tuples, calendars and row-grain tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_parts
from starloom.functions.text import fold_case_trailing
from starloom.operators.keys import assign_ids, number_rows


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of one column."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def distinct_tuples(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``columns``; NULL is a value and equals NULL."""
    return df.select(*columns).distinct()


def lookup_dimension(df: DataFrame, column: str, id_col: str = "id") -> DataFrame:
    """Keyed list of the distinct non-NULL values of ``column``; exact comparison."""
    return assign_ids(distinct_values(df, column), id_col=id_col, unique=True)


def composite_dimension(df: DataFrame, columns: Sequence[str], id_col: str = "ID") -> DataFrame:
    """Keyed distinct tuples of ``columns`` with NULL kept as a member value."""
    return assign_ids(distinct_tuples(df, columns), id_col=id_col, unique=True)


def folded_dimension(df: DataFrame, columns: Sequence[str], id_col: str = "ID") -> DataFrame:
    """Keyed tuples where case and trailing spaces do not tell members apart.

    Each class of equal tuples shows, per column, its smallest original
    spelling by code point.  Grouping runs on folded keys with partial
    aggregation, so a class holding many rows costs one small map-side row.
    """
    keys = [fold_case_trailing(F.col(c)).alias(f"_sl_fold_{c}") for c in columns]
    classes = df.select(*keys, *columns).groupBy(*[f"_sl_fold_{c}" for c in columns]).agg(
        *[F.min(c).alias(c) for c in columns]
    )
    return assign_ids(classes.select(*columns), id_col=id_col, unique=True)


def calendar_dimension(
    spark: SparkSession,
    start: dt.date,
    end: dt.date,
    id_col: str = "id",
    names: tuple[str, str, str] = ("day", "month", "year"),
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; ``start`` has id 1.

    Ids follow date order, so ``functions.day_number`` computes the same key
    from a date without a join.
    """
    days = (end - start).days + 1
    calendar = spark.range(0, days).select(
        (F.col("id") + 1).alias(id_col),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("_sl_day"),
    )
    return calendar.select(
        id_col, *[c.cast("int").alias(c_name) for c, c_name in zip(date_parts(F.col("_sl_day"), names), names)]
    )


def row_dimension(df: DataFrame, order_by: Sequence[str], columns: Sequence[str], id_col: str = "id") -> DataFrame:
    """``columns`` of every input row, repeats kept, keyed in the order of the source key ``order_by``."""
    keys = {c: f"_sl_by_{c}" for c in order_by}
    keyed = df.select(*[F.col(c).alias(name) for c, name in keys.items()], *columns)
    return number_rows(keyed, list(keys.values()), id_col=id_col).drop(*keys.values())
