"""Lenient number parsing for dirty text columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from pulseboard.functions.text import trim_spaces
from pulseboard.functions.util import as_col

# An optionally signed run of decimal digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def parse_int(c) -> Column:
    """Int when the value, trimmed of spaces, is a signed decimal integer in int range.

    Anything else ('N/A', '1.2K', '12,500', '', '1.5') becomes null; the row
    is kept.  This is the lenient cast used for ``engagement_value`` and
    ``followers_count``.
    """
    t = trim_spaces(as_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def is_invalid_int(c) -> Column:
    """True for present values that ``parse_int`` rejects."""
    col = as_col(c)
    return col.isNotNull() & parse_int(col).isNull()


def cast_int_strict(c) -> Column:
    """Plain cast to int: under ANSI mode a value that is not an integer fails the query.

    Use only on columns already known to be clean; dirty exports go through
    ``parse_int``.
    """
    return as_col(c).cast("int")
