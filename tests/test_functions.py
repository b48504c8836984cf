"""Exactness of the money, rounding and draw expressions against plain Python."""

from __future__ import annotations

import hashlib
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesengine.functions.hashing import uniform_draw
from salesengine.functions.money import mean_rounded, pct_change, ratio_rounded


def _exact_round(x: Fraction, places: int, mode) -> Decimal:
    scaled = x * 10 ** places
    whole, rest = divmod(abs(scaled.numerator), scaled.denominator)
    twice = 2 * rest
    if twice > scaled.denominator or (twice == scaled.denominator and
                                      (mode == ROUND_HALF_UP or whole % 2 == 1)):
        whole += 1
    sign = -1 if scaled < 0 else 1
    return Decimal(sign * whole) / Decimal(10 ** places)


cents = st.integers(min_value=-10**12, max_value=10**12)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(cents, cents.filter(lambda c: c != 0)), min_size=1, max_size=40))
def test_ratio_and_mean_are_exact(spark, pairs):
    rows = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs]
    df = spark.createDataFrame(rows, "a decimal(18,2), b decimal(18,2)")
    out = df.select(
        ratio_rounded("a", "b", 100, 2).alias("away"),
        ratio_rounded("a", "b", 100, 1, "half_even").alias("even"),
        mean_rounded("a", F.lit(7), 2).alias("mean"),
    ).collect()
    for (a, b), r in zip(pairs, out):
        share = Fraction(a, b) * 100
        assert r.away == float(_exact_round(share, 2, ROUND_HALF_UP))
        assert r.even == float(_exact_round(share, 1, ROUND_HALF_EVEN))
        assert r.mean == float(_exact_round(Fraction(a, 700), 2, ROUND_HALF_UP))


def test_zero_and_null_denominators(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("0.00")), (Decimal("1.00"), None)],
                               "a decimal(18,2), b decimal(18,2)")
    out = df.select(ratio_rounded("a", "b").alias("r"), pct_change("a", "b").alias("p")).collect()
    assert [(r.r, r.p) for r in out] == [(None, None), (None, None)]


def test_uniform_draw_matches_md5(spark):
    ids = [f"TXN-{i:05d}" for i in range(200)] + ["Łódź-7", ""]
    df = spark.createDataFrame([(i,) for i in ids], "sale_id string")
    got = [r.u for r in df.select(uniform_draw("sale_id", 42, "noise").alias("u")).collect()]
    want = [int(hashlib.md5(f"42|noise|{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 for i in ids]
    assert got == want
    assert all(0.0 <= u < 1.0 for u in got)
