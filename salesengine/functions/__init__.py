"""Column expressions shared by the operators; all are built-in Spark functions."""

from salesengine.functions.money import (
    MONEY, money, money_sum, cents, ratio_rounded, mean_rounded, pct_change, as_double,
)
from salesengine.functions.rounding import round_half_away, round_half_even
from salesengine.functions.hashing import uniform_draw

__all__ = [
    "MONEY", "money", "money_sum", "cents", "ratio_rounded", "mean_rounded",
    "pct_change", "as_double", "round_half_away", "round_half_even", "uniform_draw",
]
