"""Column expressions that read numbers, money, percentages and flags from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Spark's own cast also accepts words such as ``NaN`` and
# ``Infinity``; staging must never produce those, so text is checked first.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def is_number_text(col: Column) -> Column:
    """True when the text reads as a plain decimal number."""
    return col.rlike(NUMBER_PATTERN)


def read_number(col: Column, strict: bool = False, what: str = "number") -> Column:
    """Text to double.

    NULL stays NULL.  Other unreadable text gives NULL in lenient mode and
    stops the job with an error naming ``what`` in strict mode.
    """
    ok = is_number_text(col)
    value = F.when(ok, col.try_cast("double"))
    if not strict:
        return value
    return F.when(
        col.isNotNull() & ~ok,
        F.raise_error(F.concat(F.lit(f"cannot read {what} from '"), col, F.lit("'"))),
    ).otherwise(value)


_RANGES = {"int": (_INT_MIN, _INT_MAX), "bigint": (-(2**63), 2**63 - 1)}


def read_whole_number(col: Column, to: str = "int") -> Column:
    """Text to a whole number (``'2008.0'`` gives 2008); NULL if fractional or out of range.

    Plain digit strings are read exactly; text with a fraction or exponent
    goes through double, so ``to='bigint'`` is exact only below 2**53 there.
    """
    low, high = _RANGES[to]
    digits = col.rlike(r"^[+-]?[0-9]+\z")
    value = read_number(col)
    whole = (value == F.floor(value)) & value.between(low, high)
    return F.when(digits, col.try_cast(to)).when(whole, value.try_cast(to))


def parse_money(col: Column, strict: bool = True) -> Column:
    """``'$1,250,000.50'`` to 1250000.5: delete every ``$`` and ``,`` and read the rest."""
    return read_number(F.regexp_replace(col, r"[$,]", ""), strict=strict, what="money")


def parse_percent(col: Column, strict: bool = True) -> Column:
    """``'96%'`` to 96.0; the 0-100 scale is kept."""
    return read_number(F.regexp_replace(col, "%", ""), strict=strict, what="percent")


def parse_flag(col: Column) -> Column:
    """1 when the text is exactly ``t``; 0 otherwise, NULL included."""
    return col.eqNullSafe(F.lit("t")).cast("int")
