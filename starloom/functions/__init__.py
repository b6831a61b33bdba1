"""Scalar column functions: text fixes, numbers, money, flags and dates."""

from starloom.functions.dates import (
    ISO_DATE_FORMATS,
    REGISTRY_DATE_FORMATS,
    date_parts,
    date_text_key,
    day_number,
    format_date,
    parse_date,
)
from starloom.functions.numbers import (
    NUMBER_PATTERN,
    is_number_text,
    parse_flag,
    parse_money,
    parse_percent,
    read_number,
    read_whole_number,
)
from starloom.functions.text import (
    MISSING_TOKENS,
    delete_chars,
    fold_case_trailing,
    null_if_missing,
    registry_text_fix,
    replace_whole_cell,
    swap_char,
)

__all__ = [
    "ISO_DATE_FORMATS",
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "REGISTRY_DATE_FORMATS",
    "date_parts",
    "date_text_key",
    "day_number",
    "delete_chars",
    "fold_case_trailing",
    "format_date",
    "is_number_text",
    "null_if_missing",
    "parse_date",
    "parse_flag",
    "parse_money",
    "parse_percent",
    "read_number",
    "read_whole_number",
    "registry_text_fix",
    "replace_whole_cell",
    "swap_char",
]
