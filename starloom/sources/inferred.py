"""Column types worked out from the cells of text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import NUMBER_PATTERN
from starloom.functions.text import MISSING_TOKENS, null_if_missing

#: Kinds of cells, each of which can be read as any later kind; a column is of its cells' last kind.
KINDS = ("missing", "bigint", "double", "string")

#: SQL: the place in ``KINDS`` of a cell ``c`` in which missing-value tokens are NULL already.
_KIND = f"""case when c is null then 0
    when c rlike '^[+-]?[0-9]+$' and not endswith(c, '\n') and try_cast(c as bigint) is not null then 1
    when c rlike r'{NUMBER_PATTERN}' then 2 else 3 end"""


def column_types(cells: DataFrame) -> list[tuple[str, str, int]]:
    """``(column, type, missing cells)`` for each column of a table of text.

    Whole numbers of 64 bits make a column bigint, other numbers double, and any other text string; so do
    the widest cells of a mixed column.  A column without values is double.  The kinds of cells merge in any order, in one pass.
    """
    held = F.array(*[null_if_missing(F.col(f"`{name}`")) for name in cells.columns]).alias("held")
    kinds = cells.select(held).select(F.posexplode(F.expr(f"transform(held, c -> {_KIND})")))
    found = kinds.groupBy("pos").agg(F.max("col").alias("kind"), F.sum((F.col("col") == 0).cast("long")).alias("missing")).collect()
    told = {row.pos: (KINDS[row.kind or 2], row.missing) for row in found}
    return [(name, *told.get(i, ("double", 0))) for i, name in enumerate(cells.columns)]


def typed(cells: DataFrame, types: list[tuple[str, str, int]]) -> DataFrame:
    """The table with missing-value tokens as NULL and its columns of the given types."""
    return cells.select(*[null_if_missing(F.col(f"`{name}`")).cast(kind).alias(name) for name, kind, _ in types])
