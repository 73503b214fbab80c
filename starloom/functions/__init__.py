"""Column expressions used by the cleaning jobs. Each takes and returns a ``Column`` and runs inside
whole-stage code generation (built-in Spark functions only)."""

from starloom.functions.dates import date_to_int, int_to_date, null_if_future, parse_date, today
from starloom.functions.numbers import floor_at_zero, magnitude, unit_price
from starloom.functions.text import (
    decode,
    empty_to_null,
    fill_default,
    is_blank,
    is_padded,
    key_prefix,
    key_rest,
    key_suffix,
    replace_text,
    strip,
)

__all__ = [
    "date_to_int",
    "decode",
    "empty_to_null",
    "fill_default",
    "floor_at_zero",
    "int_to_date",
    "is_blank",
    "is_padded",
    "key_prefix",
    "key_rest",
    "key_suffix",
    "magnitude",
    "null_if_future",
    "parse_date",
    "replace_text",
    "strip",
    "today",
    "unit_price",
]
