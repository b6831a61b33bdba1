"""Data-quality profiles: repeated lines, repeated keys, conflicting copies, orphans.

Each profile is built from aggregations whose partial (map-side) step
collapses copies before any shuffle, so a value repeated on a third of all
rows costs one row per task, not one task holding all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_repeats(df: DataFrame, *values: F.Column) -> DataFrame:
    """Rows that agree with another row on all ``values``, NULL equal to NULL."""
    names = [f"_sl_r{i}" for i in range(len(values))]
    repeated = (
        df.groupBy(*[v.alias(n) for v, n in zip(values, names)])
        .agg(F.count(F.lit(1)).alias("_sl_n"))
        .where(F.col("_sl_n") > 1)
    )
    cond = F.lit(True)
    for v, n in zip(values, names):
        cond = cond & v.eqNullSafe(F.col(n))
    return df.join(repeated, cond, "left_semi")


def repeated_lines(
    df: DataFrame, columns: Sequence[str], file_col: str = "src_file", line_col: str = "src_line"
) -> DataFrame:
    """Lines equal to an earlier line of the same file on every column (NULL equals NULL).

    Returns ``file_col``, ``line_col`` and ``first_line``, the smallest line
    of the equal group; first occurrences are not listed.  A line is known by
    the SHA-256 digest of its file and columns, so its text never leaves the
    task that reads it, however many lines repeat.
    """
    # JSON names every cell and leaves out those that are NULL, so different lines have different texts.
    text = F.to_json(F.struct(file_col, *columns))
    lines = df.select(file_col, line_col, F.unhex(F.sha2(text, 256)).alias("_sl_digest"))
    groups = (
        lines.groupBy("_sl_digest")
        .agg(F.min(line_col).alias("first_line"), F.count(F.lit(1)).alias("_sl_n"))
        .where(F.col("_sl_n") > 1)
        .drop("_sl_n")
    )
    return (
        lines.join(groups, "_sl_digest")
        .where(F.col(line_col) > F.col("first_line"))
        .select(file_col, line_col, "first_line")
    )


def repeated_keys(df: DataFrame, key: str, version_col: str | None = None) -> DataFrame:
    """Keys on two or more rows: rows, distinct full rows and distinct ``version_col`` values.

    Repeated keys are found on the key column alone, and only their rows are
    compared on every column, with NULL equal to NULL.  Copies are collapsed
    first (one row per distinct full row with its count), so the per-key step
    needs a single distinct count.
    """
    columns = df.columns
    versions = _with_repeats(df, F.col(key)).groupBy(*columns).agg(F.count(F.lit(1)).alias("_sl_n"))
    aggs = [
        F.sum("_sl_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
    ]
    if version_col is not None:
        aggs.append(F.count_distinct(version_col).alias("scrapes"))
    return versions.groupBy(key).agg(*aggs).where(F.col("row_count") > 1)


def conflicting_copies(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Key tuples on two or more rows, with whether ``value`` differs among them.

    NULL counts as a value of its own: NULL beside 't' is a conflict, two
    NULLs are not.  Decided from min, max and non-NULL counts, so no
    distinct aggregation is needed.
    """
    v = F.col(value)
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(v).alias("_sl_set"),
            F.min(v).alias("_sl_lo"),
            F.max(v).alias("_sl_hi"),
        )
        .where(F.col("row_count") > 1)
        .select(
            *keys,
            "row_count",
            (
                F.coalesce(F.col("_sl_lo") != F.col("_sl_hi"), F.lit(False))
                | ((F.col("_sl_set") > 0) & (F.col("_sl_set") < F.col("row_count")))
            ).alias("conflicting"),
        )
    )


def orphan_keys(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str, count_as: str
) -> DataFrame:
    """Child key values with no parent row, with how many child rows carry each.

    The child is counted per key first (partial aggregation), so the
    anti-join sees one row per key rather than every child row.
    """
    counted = child.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_as)
    )
    parents = parent.select(F.col(parent_key).alias("_sl_parent")).distinct()
    return counted.join(parents, F.col(column) == F.col("_sl_parent"), "left_anti")
