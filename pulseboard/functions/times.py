"""Typing the text times of the exports.

Times arrive as text in two forms, ``yyyy-MM-dd HH:mm:ss`` and the day-first
``dd/MM/yyyy HH:mm``.  Slash dates are always read day first, because reading
them month first silently moves ambiguous rows.  Profile join dates come as
``yyyy-MM-dd``, ``yyyy/MM/dd`` or ``dd/MM/yyyy``.  Impossible dates and any
other text give null.  Times carry no zone and are read as UTC whatever the
session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from pulseboard.functions.util import as_col

# Accepted forms of event times, tried in this order.
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm")
# Accepted forms of profile join dates, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy")


def digits_form(fmt: str) -> str:
    """The pattern of texts that have a digit wherever ``fmt`` has a letter, and else its characters."""
    return "^" + "".join("[0-9]" if c.isalpha() else c for c in fmt) + r"\z"


def _parse_utc(text: Column, fmt: str) -> Column:
    # Appending the zone makes the parse independent of the session zone.  The
    # parser takes signed and longer years too, so the text's form is checked first.
    return F.when(text.rlike(digits_form(fmt)), F.try_to_timestamp(F.concat(text, F.lit(" UTC")), F.lit(fmt + " VV")))


def parse_event_time(c, formats=TIMESTAMP_FORMATS) -> Column:
    """Timestamp from the first format that parses the whole text, else null."""
    col = as_col(c)
    return F.coalesce(*[_parse_utc(col, f) for f in formats])


def parse_join_date(c, formats=DATE_FORMATS) -> Column:
    """Date from the first format that parses the whole text, else null."""
    col = as_col(c)
    return F.coalesce(*[utc_date(_parse_utc(col, f)) for f in formats])


# Lengths in microseconds.  Calendar parts are computed from the instant itself:
# a detour over the session zone's local time is ambiguous when clocks change.
_LENGTHS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _whole(ts, unit: str) -> Column:
    return F.floor(F.unix_micros(as_col(ts)) / F.lit(_LENGTHS[unit]))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_whole(ts, "day").cast("int"))


def utc_field(ts, field: str) -> Column:
    """The hour, or a field of the date ('weekday', 'month', ...), of a timestamp in UTC."""
    return F.pmod(_whole(ts, "hour"), F.lit(24)) if field == "hour" else getattr(F, field)(utc_date(ts))


def utc_trunc(ts, unit: str) -> Column:
    """Truncate a timestamp to a minute, hour, day or longer boundary in UTC."""
    if unit in _LENGTHS:
        return F.timestamp_micros(_whole(ts, unit) * _LENGTHS[unit])
    return F.timestamp_seconds(F.unix_date(F.trunc(utc_date(ts), unit)).cast("long") * 86_400)


def ntz_as_utc(c) -> Column:
    """A zone-less timestamp read as a UTC instant, whatever the session zone."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), as_col(c)).cast("timestamp")
