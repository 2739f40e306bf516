"""Column expressions: text cleaning, quantity parsing, calendar and clock helpers.

All of them compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import re
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as typed at the till: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. A comma is not a decimal mark.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A UUID in its standard spellings: 32 hex digits, plain or hyphenated 8-4-4-4-12,
# any case, optionally in braces, optionally prefixed by "urn:uuid:".
UUID_TEXT = (
    r"^(?i)(urn:uuid:)?"
    r"(\{([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9a-f]{32})\}"
    r"|([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9a-f]{32}))\z"
)

_MAX_DOUBLE = sys.float_info.max


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_label(c) -> Column:
    """Trimmed, lower-cased label, so that case and surrounding spaces don't matter."""
    return F.lower(strip_ws(c))


# The same number with optional surrounding white space, so one match validates the raw text
# (the cast to double ignores surrounding white space itself).
PADDED_DECIMAL_NUMBER = r"^\s*" + DECIMAL_NUMBER[1:-1] + r"\s*$"


def number_or_null(text) -> Column:
    """The text, trimmed of white space, read as a finite decimal number, or NULL."""
    t = _col(text)
    value = F.when(t.rlike(PADDED_DECIMAL_NUMBER), t.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), value)


def quantity_units(text) -> Column:
    """Units of a sale line: the number truncated toward zero; 0 when the text is not a finite number."""
    return F.coalesce(number_or_null(text).try_cast("long"), F.lit(0).cast("long"))


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def week_start(d) -> Column:
    """Monday on or before the date."""
    return F.trunc(_col(d), "week")


def iso_weekday(d) -> Column:
    """ISO day of week: 1 Monday to 7 Sunday."""
    return F.weekday(_col(d)) + 1


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def utc_format(ts, fmt: str) -> Column:
    """A timestamp as UTC text, whatever the session time zone; ``fmt`` has yyyyMMdd, HH, mm and ss in this order."""
    # through the UTC date and the seconds since its midnight: the hour that a clock change skips has no session time
    seconds = F.pmod(F.floor(F.unix_micros(_col(ts)) / 1_000_000), F.lit(86_400)).cast("int")
    parts = {"yyyyMMdd": F.date_format(utc_date(ts), "yyyyMMdd"), "HH": seconds / 3600, "mm": seconds % 3600 / 60, "ss": seconds % 60}
    text = [p if name == "yyyyMMdd" else F.lpad(F.floor(p).cast("string"), 2, "0") for name, p in parts.items()]
    return F.format_string(re.sub("yyyyMMdd|HH|mm|ss", "%s", fmt).replace("'", ""), *text)


def is_uuid_text(c) -> Column:
    """True when the text is a UUID in a standard spelling (no surrounding spaces)."""
    return F.coalesce(_col(c).rlike(UUID_TEXT), F.lit(False))


def whole_weeks_between(start, end) -> Column:
    """Whole weeks from ``start`` to ``end`` (dates)."""
    return F.floor(F.datediff(_col(end), _col(start)) / 7).cast("int")
