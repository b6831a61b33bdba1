"""Column expressions that clean text cells.

Every function takes and returns a ``Column`` so it stays inside Spark's
generated code; none of them touches Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell spellings that mean "missing" in exported CSV files (the
# default missing-value list of pandas' CSV reader); staging maps exactly
# these, case as written, to NULL.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(col: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL where the whole cell equals a missing-value token, else the cell."""
    return F.when(~col.isin(list(tokens)), col)


def replace_whole_cell(col: Column, value: str, replacement: str) -> Column:
    """Replace a cell that equals ``value`` exactly; partial matches stay."""
    return F.when(col == F.lit(value), F.lit(replacement)).otherwise(col)


def delete_chars(col: Column, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``.

    Byte-level ``replace`` on the UTF-8 text, several times faster than
    ``translate``, which decodes every value.
    """
    for ch in chars:
        col = F.replace(col, F.lit(ch), F.lit(""))
    return col


def swap_char(col: Column, old: str, new: str) -> Column:
    """Replace every occurrence of one character by another."""
    return F.replace(col, F.lit(old), F.lit(new))


def registry_text_fix(col: Column) -> Column:
    """The registry's three cell fixes, in order.

    A cell that is exactly ``.0`` becomes empty (``12.0`` is untouched), then
    apostrophes are deleted, then every comma becomes a dot, so decimal
    commas such as ``1285,5`` read as numbers.  Free text gets the same
    treatment.  NULL stays NULL.
    """
    return swap_char(delete_chars(replace_whole_cell(col, ".0", ""), "'"), ",", ".")


@cache
def _folded_apart() -> tuple[str, str]:
    """Lower-case characters that case folding maps to another character, and those characters."""
    lower = [c for c in map(chr, range(0x80, 0x20000)) if len(c.casefold()) == 1 and c.lower() == c != c.casefold()]
    # Folded to one character, though their full folding has several.
    single = {"\u1fd3": "\u0390", "\u1fe3": "\u03b0", "\ufb05": "\ufb06"}
    return "".join([*lower, *single]), "".join([*(c.casefold() for c in lower), *single.values()])


def fold_case_trailing(col: Column) -> Column:
    """Comparison key that ignores case and trailing spaces, keeping leading ones.

    Follows Unicode's simple case folding, so ``\u03a3``, ``\u03c3`` and the final ``\u03c2`` agree.
    """
    return F.translate(F.lower(F.rtrim(col)), *_folded_apart())
