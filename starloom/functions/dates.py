"""Column expressions for date text, calendar keys and date parts."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registration dates appear day-first with a four- or two-digit year, or as ISO
# text; the first format that reads the text wins.  Two-digit years are 20yy.
REGISTRY_DATE_FORMATS: tuple[str, ...] = ("dd.MM.yyyy", "dd.MM.yy", "yyyy-MM-dd")
ISO_DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd",)
DAY_FIRST_FORMATS: tuple[str, ...] = ("dd.MM.yyyy",)
MONTH_FIRST_FORMATS: tuple[str, ...] = ("MM.dd.yyyy",)


def _shape_of(fmt: str) -> str:
    """Regex for the exact shape of a fixed-width pattern such as ``dd.MM.yyyy``."""
    out = []
    for run in re.finditer(r"([dMy])\1*|.", fmt):
        token = run.group(0)
        out.append(rf"[0-9]{{{len(token)}}}" if token[0] in "dMy" else re.escape(token))
    return "^" + "".join(out) + r"\z"


def parse_date(col: Column, formats: Sequence[str] = REGISTRY_DATE_FORMATS) -> Column:
    """Text to date using the first format whose shape and calendar both fit.

    Each format must match the text's exact shape (``01.02.21`` is not read as
    ``dd.MM.yyyy``), and impossible dates such as ``31.02.2021`` or
    ``00.00.0000`` give NULL rather than an error.
    """
    readings = [
        F.when(col.rlike(_shape_of(fmt)), F.try_to_date(col, fmt)) for fmt in formats
    ]
    return F.coalesce(*readings) if len(readings) > 1 else readings[0]


def format_date(col: Column) -> Column:
    """Date to ISO text ``yyyy-MM-dd``."""
    return F.date_format(col, "yyyy-MM-dd")


def date_parts(col: Column, names: Sequence[str] = ("day", "month", "year")) -> list[Column]:
    """Day of month, month and year of a date, aliased with ``names``."""
    day, month, year = names
    return [F.dayofmonth(col).alias(day), F.month(col).alias(month), F.year(col).alias(year)]


def date_text_key(year: Column, month: Column, day: Column) -> Column:
    """Unpadded ``year-month-day`` text such as ``2011-8-3``; NULL if any part is NULL."""
    return F.concat(
        year.cast("string"), F.lit("-"), month.cast("string"), F.lit("-"), day.cast("string")
    )


def day_number(col: Column, start: dt.date, end: dt.date) -> Column:
    """Position of a date in the calendar ``start..end`` (``start`` is 1), NULL outside it.

    Calendar dimensions number their days this way, so this expression gives
    the same key as joining the calendar on the date, without the join.
    """
    inside = col.between(F.lit(start), F.lit(end))
    return F.when(inside, F.datediff(col, F.lit(start)).cast("long") + F.lit(1))
