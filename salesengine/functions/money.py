"""Exact money arithmetic.

Stored amounts are doubles holding two decimal places. Summing doubles depends
on the order in which partitions are combined, which can flip a rounded cent or
a rank, so sums are taken as decimals and ratios are rounded with integer
arithmetic on hundredths. The results are the same for any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# One stored amount: up to 16 integer digits and 2 decimals.
MONEY = DecimalType(18, 2)
_WIDE = DecimalType(38, 2)
_INTEGRAL = DecimalType(38, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """An amount as an exact two-place decimal."""
    return _col(c).cast(MONEY)


def money_sum(c) -> Column:
    """Exact sum of two-place amounts; null when there is no value."""
    return F.sum(money(c))


def as_double(c) -> Column:
    return _col(c).cast("double")


def cents(c) -> Column:
    """A two-place decimal amount as an integral count of hundredths."""
    return (_col(c).cast(_WIDE) * F.lit(100)).cast(_INTEGRAL)


def _divmod(n: Column, d: Column) -> tuple[Column, Column]:
    """Quotient and remainder of non-negative integral decimals."""
    r = F.pmod(n, d)
    q = ((n - r) / d).cast(_INTEGRAL)
    return q, r


def divide_rounded(n: Column, d: Column, mode: str = "half_away") -> Column:
    """n / d rounded to a whole number, both integral; null when d is 0 or null.

    ``half_away`` rounds ties away from zero (SQL ROUND); ``half_even`` rounds
    ties to the even neighbour (pandas and NumPy rounding).
    """
    n = n.cast(_INTEGRAL)
    d = d.cast(_INTEGRAL)
    a, b = F.abs(n), F.abs(d)
    negative = (n < 0) != (d < 0)
    if mode == "half_away":
        q, _ = _divmod(a * 2 + b, b * 2)
    elif mode == "half_even":
        q0, r = _divmod(a, b)
        bump = (F.when(r * 2 > b, 1)
                .when((r * 2 == b) & (F.pmod(q0, F.lit(2)) == 1), 1)
                .otherwise(0))
        q = q0 + bump
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    q = F.when(negative, -q).otherwise(q)
    return F.when(d != 0, q)


def ratio_rounded(num, den, factor: int = 100, places: int = 2,
                  mode: str = "half_away") -> Column:
    """factor x num / den rounded to ``places`` decimals, as a double.

    ``num`` and ``den`` are two-place amounts (decimal or double). The ratio is
    computed exactly; null when ``den`` is zero or null.
    """
    scale = 10 ** places
    q = divide_rounded(cents(num) * F.lit(factor * scale), cents(den), mode)
    return q.cast("double") / F.lit(float(scale))


def mean_rounded(total, count, places: int = 2, mode: str = "half_away") -> Column:
    """Exact mean of two-place amounts (total / count), rounded to ``places``."""
    scale = 10 ** places
    q = divide_rounded(cents(total) * F.lit(scale), _col(count).cast(_INTEGRAL) * F.lit(100), mode)
    return q.cast("double") / F.lit(float(scale))


def pct_change(current, previous) -> Column:
    """Unrounded percent change of two-place amounts; null for a zero or null base."""
    diff = (_col(current).cast(_WIDE) - _col(previous).cast(_WIDE)) * F.lit(100)
    base = _col(previous).cast(_WIDE)
    return F.when(base != 0, diff.cast("double") / base.cast("double"))
