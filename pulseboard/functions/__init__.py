"""Column expressions built from native Spark functions (no Python per row)."""

from pulseboard.functions.numbers import is_invalid_int, parse_int
from pulseboard.functions.text import (NULL_TOKENS, normalize_label, null_if_token,
                                       text_length, trim_spaces)
from pulseboard.functions.tiers import creator_size
from pulseboard.functions.times import parse_event_time, parse_join_date

__all__ = [
    "NULL_TOKENS", "creator_size", "is_invalid_int", "normalize_label", "null_if_token",
    "parse_event_time", "parse_int", "parse_join_date", "text_length", "trim_spaces",
]
