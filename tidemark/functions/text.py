"""Text checks and strict text-to-number parsing.

Numbers arrive as text in topic records and files. Parsing is strict: a value
either matches the stated pattern and converts exactly, or becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits only: no spaces, no line break at the end.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# An optional minus followed by decimal digits only, no spaces.
SIGNED_DIGITS = r"^-?[0-9]+\z"
# Digits only.
DIGITS = r"^[0-9]+\z"
# A decimal number: optional sign, digits, optional fraction and exponent,
# surrounding white space allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Null, empty, or white space only. \p{javaWhitespace} is Java's notion of
# white space: space, tab, line breaks, form feed, the separator controls and
# the Unicode space separators other than the no-break spaces.
BLANK_TEXT = r"^\p{javaWhitespace}*$"


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return col.isNull() | col.rlike(BLANK_TEXT)


def not_blank(col: Column) -> Column:
    return ~is_blank(col)


def parse_long(col: Column, pattern: str = INTEGER_TEXT) -> Column:
    """``col`` as a 64-bit integer when it matches ``pattern`` and fits, else null."""
    return F.when(col.rlike(pattern), col.try_cast("bigint"))


def parse_double(col: Column) -> Column:
    """``col`` as a double when it is a decimal number, else null."""
    return F.when(col.rlike(DECIMAL_TEXT), F.trim(col).try_cast("double"))


def is_integer_text(col: Column, pattern: str = INTEGER_TEXT) -> Column:
    """True when ``col`` matches ``pattern`` and fits a 64-bit integer."""
    return F.coalesce(col.rlike(pattern) & col.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal_text(col: Column) -> Column:
    return F.coalesce(col.rlike(DECIMAL_TEXT), F.lit(False))


def strip_trailing_empty_fields(col: Column, sep: str = ":") -> Column:
    """Remove trailing empty fields, i.e. trailing separators."""
    return F.regexp_replace(col, f"(?:{_quote(sep)})+$", "")


def _quote(sep: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in sep)
