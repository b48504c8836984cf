"""Exact quantiles with linear interpolation, computed without one big task.

The usual exact percentile keeps every value of a group in one buffer. Here a
sketch first brackets each wanted rank closely. One pass counts the values
between the brackets, which shows exactly where each rank lies, and only the
values there are ordered. A poor sketch makes that part larger, never the
result wrong. Equal values are counted before they move, so a hot value is a
single row.

For probability p over n values, h = (n - 1) p; the result is the value of
rank floor(h) when h is whole, else (ceil(h) - h) x lower + (h - floor(h)) x
upper, the interpolation of Spark's ``percentile``, pandas and NumPy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesengine.operators.joins import null_safe_join
from salesengine.session import materialize, store_small

# The sketch misses a rank by at most one part in this many.
ACCURACY = 10_000


def _clean_value(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def _ranks(p: float) -> tuple[Column, Column, Column]:
    """The position of probability ``p`` among ``n`` values, and the ranks below and above it."""
    h = (F.col("n") - 1).cast("double") * F.lit(float(p))
    return h, F.floor(h), F.ceil(h)


def _part_of(rank: Column) -> Column:
    """The part that holds a rank, from the number of values below each part."""
    return F.size(F.filter("_below", lambda below: below <= rank)) - 1


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = (), names: Sequence[str] | None = None,
                    accuracy: int = ACCURACY, stored: bool = True) -> DataFrame:
    """One row per group of ``by`` with one column per probability.

    Nulls and NaN are skipped; groups without any value are absent. Also
    returns ``n``, the number of values of the group. With ``stored`` the
    result (one row per group) is computed now and kept as a checkpoint, so
    plans that use it several times stay small.
    """
    by = list(by)
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    v = _clean_value(F.col(value).cast("double"))
    values = df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull())

    shares = sorted({min(max(p + side * 2 / accuracy, 0.0), 1.0) for p in probs for side in (-1, 1)})
    cuts = materialize(values.groupBy(*by).agg(F.percentile_approx("_v", shares, accuracy).alias("_cuts")), "cuts")
    # Part i holds the values above i of the cuts.
    part = sum(((F.col("_v") > F.col("_cuts")[i]).cast("int") for i in range(len(shares))), F.lit(0))

    # Plain counts, which need no sorted rows; the cuts are joined again to the few sums.
    upto = [F.count_if(part <= i).alias(f"_upto{i}") for i in range(len(shares))]
    sums = null_safe_join(values, cuts, by).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *upto)
    counted = null_safe_join(sums, cuts, by).select(
        *by, "n", "_cuts", F.array(F.lit(0).cast("long"), *[f"_upto{i}" for i in range(len(shares))]).alias("_below"))
    wanted = [_part_of(rank) for p in probs for rank in _ranks(p)[1:]]
    counted = materialize(counted.withColumn("_parts", F.array(*wanted)), "counted")

    near = (null_safe_join(values, counted, by).withColumn("_part", part)
            .where(F.array_contains("_parts", F.col("_part")))
            .withColumn("_before", F.col("_below")[F.col("_part")])
            .groupBy(*by, "n", "_part", "_before", "_v").agg(F.count(F.lit(1)).alias("_c")))
    in_part = Window.partitionBy(*by, "n", "_part", "_before").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = near.withColumn("_upto", F.col("_before") + F.sum("_c").over(in_part))

    aggs, outs = [], []
    for i, (p, name) in enumerate(zip(probs, names)):
        h, lower_rank, upper_rank = _ranks(p)
        aggs.append(F.min(F.when(F.col("_upto") > lower_rank, F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(F.col("_upto") > upper_rank, F.col("_v"))).alias(f"_hi{i}"))
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        outs.append(F.when(upper_rank == lower_rank, lo).otherwise(
            (upper_rank - h) * lo + (h - lower_rank) * hi).alias(name))
    result = ranked.groupBy(*by, "n").agg(*aggs).select(*by, "n", *outs)
    return store_small(result) if stored else result


def long_values(df: DataFrame, columns: Sequence[str], name: str = "column_name",
                value: str = "value") -> DataFrame:
    """Unpivot numeric columns into (column name, value) rows, as doubles."""
    pairs = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
             for c in columns]
    return df.select(F.inline(F.array(*pairs)))


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles and k x IQR fences per column: one row per column."""
    quartiles = exact_quantiles(long_values(df, columns), "value", [0.25, 0.75],
                                by=["column_name"], names=["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        "column_name", "n", "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"))


def fences_row(fences: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The fences of several columns pivoted into one row: ``<col>_lower``, ``<col>_upper``."""
    aggs = []
    for c in columns:
        mine = F.col("column_name") == F.lit(c)
        aggs.append(F.max(F.when(mine, F.col("lower_fence"))).alias(f"{c}_lower"))
        aggs.append(F.max(F.when(mine, F.col("upper_fence"))).alias(f"{c}_upper"))
    return fences.agg(*aggs)
