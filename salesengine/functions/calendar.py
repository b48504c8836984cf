"""Calendar parts and labels of a sale date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_label(date) -> Column:
    """``Q1`` to ``Q4`` for a date."""
    return F.concat(F.lit("Q"), F.quarter(_col(date)).cast("string"))


def quarter_of_month(month) -> Column:
    """``Q1`` to ``Q4`` for a month number 1 to 12."""
    return F.concat(F.lit("Q"), (F.floor((_col(month) - 1) / 3) + 1).cast("int").cast("string"))


def month_label(month) -> Column:
    """English three-letter month name for a month number 1 to 12."""
    return F.date_format(F.make_date(F.lit(2000), _col(month), F.lit(1)), "MMM")


def iso_text(date) -> Column:
    return F.date_format(_col(date), "yyyy-MM-dd")
