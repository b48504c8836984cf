"""Text labels for reports and charts: sale ids, money, millions, percents, lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_id_label(number, prefix: str = "TXN-", width: int = 5) -> Column:
    """``TXN-00042``: the number padded to at least ``width`` digits, never cut."""
    return F.format_string(f"{prefix}%0{width}d", _col(number).cast("long"))


def _fixed(x: Column, places: int) -> Column:
    # Rounded half away from zero first, as the reports round, then formatted.
    return F.format_number(F.round(x, places), places)


def money_label(amount, currency: str = "INR", places: int = 2) -> Column:
    """Amount with thousands separators, e.g. ``INR 1,234,567.89``."""
    return F.concat(F.lit(f"{currency} "), _fixed(_col(amount), places))


def millions_label(amount, places: int = 1) -> Column:
    """Amount in millions, e.g. ``43.5M``."""
    return F.concat(_fixed(_col(amount) / F.lit(1_000_000.0), places), F.lit("M"))


def percent_label(pct, places: int = 1, signed: bool = True) -> Column:
    """A percent with an explicit sign for changes, e.g. ``+4.2%`` or ``-36.5%``."""
    text = _fixed(F.abs(_col(pct)), places)
    if not signed:
        return F.concat(_fixed(_col(pct), places), F.lit("%"))
    sign = F.when(_col(pct) < 0, "-").otherwise("+")
    return F.when(_col(pct).isNotNull(), F.concat(sign, text, F.lit("%")))


def joined_list(values, separator: str = ", ") -> Column:
    """Array of text joined into one string."""
    return F.array_join(_col(values), separator)
