"""Rounding of doubles to a number of decimal places.

Both modes scale by 10^n, round to a whole number and scale back, so a value
such as 1.005 is rounded as the double 100.49999... it becomes, the way SQL
engines and NumPy do. Adding 0.0 turns a negative zero into zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, places: int = 0) -> Column:
    """SQL ROUND: ties go away from zero."""
    scale = float(10 ** places)
    return F.round(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_half_even(c, places: int = 0) -> Column:
    """Banker's rounding as in pandas ``Series.round``: ties go to the even neighbour."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
