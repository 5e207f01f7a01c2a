"""Scalar text helpers: label normalisation, null tokens, lengths."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

from pulseboard.functions.util import as_col

# Text that the profile export uses to mean "no value", compared after
# trimming spaces and upper-casing.
NULL_TOKENS = ("NULL", "N/A", "NA", "NONE", "")


def trim_spaces(c) -> Column:
    """Remove leading and trailing ASCII spaces only (tabs, no-break spaces stay)."""
    return F.btrim(as_col(c), F.lit(" "))


def normalize_label(c) -> Column:
    """Trim ASCII spaces, then upper-case; null stays null, all-space becomes ''."""
    return F.upper(trim_spaces(c))


def null_if_token(c, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when the trimmed, upper-cased value is a null token; else unchanged."""
    col = as_col(c)
    return F.when(~normalize_label(col).isin(list(tokens)), col)


def text_length(c) -> Column:
    """Number of Unicode characters; null for null."""
    return F.length(as_col(c))
