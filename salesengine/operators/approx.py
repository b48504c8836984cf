"""Approximate statistics for tables too large for exact buffers.

Quantiles use Spark's ``percentile_approx`` (a mergeable summary of fixed
size per task); distinct counts use DataSketches HLL sketches, which count
exactly while a group is small and within about 1% beyond.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesengine.functions.parsing import nan_to_null
from salesengine.operators.profiling import OUTLIER_COLUMNS, count_outside
from salesengine.operators.quantiles import long_values

# Rank error of percentile_approx is at most n / accuracy.
FENCE_ACCURACY = 10_000
MEDIAN_ACCURACY = 1_000
SKETCH_LG_K = 14


def approx_outlier_fences(df: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS,
                          k: float = 1.5, accuracy: int = FENCE_ACCURACY) -> DataFrame:
    """Approximate quartiles per column with fences derived from them and exact outlier counts."""
    columns = list(columns)
    values = long_values(df, columns).where(F.col("value").isNotNull() & ~F.isnan("value"))
    quartiles = values.groupBy("column_name").agg(
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("_q"))
    iqr = F.col("q3") - F.col("q1")
    fences = (quartiles.select("column_name", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
              .select("column_name", "q1", "q3", iqr.alias("iqr"),
                      (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
                      (F.col("q3") + F.lit(k) * iqr).alias("upper_fence")))
    counts = count_outside(df, fences, columns)
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return (fences.join(counts, "column_name", "left")
            .select("column_name", "q1", "q3", "iqr", "lower_fence", "upper_fence",
                    F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"))
            .orderBy(order))


def approx_median_by_group(df: DataFrame, value: str = "unit_price", by: str = "drug_name",
                           accuracy: int = MEDIAN_ACCURACY, count_name: str = "priced_rows",
                           median_name: str = "median_price") -> DataFrame:
    """Per group: exact count of values and an approximate median (null without values)."""
    v = nan_to_null(F.col(value))
    return (df.groupBy(by).agg(F.count(v).alias(count_name),
                               F.percentile_approx(v, 0.5, accuracy).alias(median_name))
            .orderBy(F.asc_nulls_first(by)))


def approx_distinct_by_group(df: DataFrame, value: str = "rep_name",
                             by: Sequence[str] = ("year", "quarter"), lg_k: int = SKETCH_LG_K,
                             count_name: str = "transactions", distinct_name: str = "active_reps") -> DataFrame:
    """Per group: exact row count and a sketch estimate of distinct non-null values."""
    by = list(by)
    estimate = F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k))).cast("long")
    return (df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name), estimate.alias(distinct_name))
            .orderBy(*by))
