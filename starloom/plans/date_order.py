"""Dates of files that do not say whether the day or the month comes first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import DAY_FIRST_FORMATS, MONTH_FIRST_FORMATS, parse_date


def read_dates_by_file(lines: DataFrame, file: Sequence[str], text: str) -> DataFrame:
    """``lines`` with ``date_order`` and the date ``d_reg`` read from ``text`` in that order.

    The order is decided for each file, named by the columns ``file``, from all its texts: ``day_first`` if some are a date only
    that way and none only the other way, ``month_first`` in the opposite case, else ``undecided``.  Dates of undecided
    files stay NULL and are never guessed.
    """
    day_first, month_first = (parse_date(F.col(text), formats) for formats in (DAY_FIRST_FORMATS, MONTH_FIRST_FORMATS))
    read = lines.withColumns({"_day_first": day_first, "_month_first": month_first})
    proofs = read.groupBy(*file).agg(
        F.bool_or(F.col("_day_first").isNotNull() & F.col("_month_first").isNull()).alias("_for_day"),
        F.bool_or(F.col("_month_first").isNotNull() & F.col("_day_first").isNull()).alias("_for_month"),
    )
    order = F.expr("case when _for_day and not _for_month then 'day_first' when _for_month and not _for_day then 'month_first' else 'undecided' end")
    decided = proofs.select(*[F.col(c).alias(f"_file_{c}") for c in file], order.alias("date_order"))
    same_file = F.lit(True)
    for c in file:
        same_file &= F.col(c).eqNullSafe(F.col(f"_file_{c}"))
    date = F.when(F.col("date_order") == "day_first", F.col("_day_first")).when(F.col("date_order") == "month_first", F.col("_month_first"))
    return read.join(decided, same_file).select(*lines.columns, "date_order", date.alias("d_reg"))
