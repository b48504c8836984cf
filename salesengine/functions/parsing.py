"""Lenient parsing of the text export.

Values are trimmed of surrounding white space first. A date must be an ISO
``yyyy-MM-dd`` calendar day; a whole number is digits with an optional sign; a
measure must be a plain decimal number. Anything else (empty text, ``NaN``,
``n/a``, thousands separators, words) becomes null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\r\f\u000b"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """Empty or white space only (false for null)."""
    return trimmed(c) == F.lit("")


def is_padded(c) -> Column:
    """Not blank, with leading or trailing white space."""
    return (~is_blank(c)) & (trimmed(c) != _col(c))


def parse_iso_date(c) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(ISO_DAY), F.try_to_date(t, "yyyy-MM-dd"))


def parse_int(c) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))


def parse_decimal(c) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def nan_to_null(c) -> Column:
    """Missing numbers are null, never NaN."""
    x = _col(c)
    return F.when(~F.isnan(x), x)
