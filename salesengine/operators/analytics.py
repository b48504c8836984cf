"""The revenue analyses of the sale table.

Every analysis aggregates first and windows afterwards, so windows only ever
see one row per group (a region, a month, a rep), never fact rows. Money is
summed exactly as decimals; all rounding is half away from zero, as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesengine.functions.money import as_double, mean_rounded, money_sum, ratio_rounded
from salesengine.operators.joins import null_safe_join

MET_FROM = 100.0
NEAR_FROM = 85.0


def sales_by(df: DataFrame, by: str = "region") -> DataFrame:
    """Per value of ``by``: sales, units, revenue, mean sale and share of the total.

    The share divides the unrounded group sum by the unrounded grand total; the
    total is a window over the grouped rows, so the table is scanned once.
    Highest revenue first.
    """
    grouped = df.groupBy(by).agg(
        F.count("sale_id").alias("total_transactions"),
        F.sum("units_sold").alias("total_units"),
        money_sum("revenue").alias("_revenue"),
        F.count("revenue").alias("_priced"),
    )
    grand_total = F.sum("_revenue").over(Window.partitionBy())
    return (
        grouped.select(
            by,
            "total_transactions",
            "total_units",
            as_double("_revenue").alias("total_revenue"),
            mean_rounded("_revenue", "_priced", 2).alias("avg_revenue_per_sale"),
            ratio_rounded("_revenue", grand_total, 100, 2).alias("revenue_share_pct"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first(by))
    )


def region_sales(df: DataFrame) -> DataFrame:
    return sales_by(df, "region")


def channel_sales(df: DataFrame) -> DataFrame:
    return sales_by(df, "channel")


def top_drugs_per_group(df: DataFrame, by: str = "region", n: int = 3) -> DataFrame:
    """Drugs ranked densely by rounded revenue within each group; ranks 1 to n.

    Ties share a rank, so a group can return more than n rows. Spark runs the
    rank filter as a per-group limit ahead of the final sort.
    """
    grouped = df.groupBy(by, "drug_name", "drug_class").agg(
        money_sum("revenue").alias("_revenue"),
        F.sum("units_sold").alias("total_units"),
    )
    rank = F.dense_rank().over(Window.partitionBy(by).orderBy(F.desc_nulls_last("_revenue")))
    return (
        grouped.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= n)
        .select(by, "rank", "drug_name", "drug_class",
                as_double("_revenue").alias("total_revenue"), "total_units")
        .orderBy(F.asc_nulls_first(by), "rank", F.asc_nulls_first("drug_name"),
                 F.asc_nulls_first("drug_class"))
    )


def monthly_growth(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Revenue and sales per (year, month) with the previous present month and growth.

    The previous month is the preceding row that exists, even across a gap.
    Growth is in percent to 2 places; null on the first row and for a zero base.
    With ``partition_by`` the sequence restarts within each group.
    """
    keys = list(partition_by)
    grouped = df.groupBy(*keys, "year", "month").agg(
        money_sum("revenue").alias("_revenue"),
        F.count("sale_id").alias("transactions"),
    )
    order = Window.partitionBy(*keys).orderBy("year", "month")
    previous = F.lag("_revenue").over(order)
    out = grouped.select(
        *keys, "year", "month", "_revenue", "transactions", previous.alias("_previous"),
    )
    return (
        out.select(
            *keys,
            "year",
            "month",
            as_double("_revenue").alias("monthly_revenue"),
            as_double("_previous").alias("prev_month_revenue"),
            ratio_rounded(F.col("_revenue") - F.col("_previous"), F.col("_previous"), 100, 2)
            .alias("mom_growth_pct"),
            "transactions",
        )
        .orderBy(*[F.asc_nulls_first(k) for k in keys], "year", "month")
    )


def performance_status(pct, met: float = MET_FROM, near: float = NEAR_FROM):
    """Three-level band of an attainment percent; null falls to the lowest band."""
    pct = F.col(pct) if isinstance(pct, str) else pct
    return (F.when(pct >= F.lit(met), "Target Met")
            .when(pct >= F.lit(near), "Near Target")
            .otherwise("Below Target"))


def rep_performance(df: DataFrame, met: float = MET_FROM, near: float = NEAR_FROM) -> DataFrame:
    """Per (rep, manager, region): actual against target, attainment, rank, status.

    Attainment uses the rounded sums and is rounded to 1 place; the rank orders
    reps by actual revenue within the region, ties sharing a rank with gaps.
    Highest attainment first.
    """
    keys = ["rep_name", "manager", "region"]
    grouped = df.groupBy(*keys).agg(
        money_sum("revenue").alias("_actual"),
        money_sum("target_revenue").alias("_target"),
    )
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.desc_nulls_last("_actual")))
    pct = ratio_rounded("_actual", "_target", 100, 1)
    return (
        grouped.select(
            rank.cast("int").alias("rank"),
            *keys,
            as_double("_actual").alias("actual_revenue"),
            as_double("_target").alias("target_revenue"),
            pct.alias("achievement_pct"),
        )
        .withColumn("performance_status", performance_status("achievement_pct", met, near))
        .orderBy(F.desc_nulls_last("achievement_pct"), *[F.asc_nulls_first(k) for k in keys])
    )


def quarterly_summary(df: DataFrame) -> DataFrame:
    """Per (year, quarter): revenue, sales, active reps, mean sale, year to date, share.

    Year to date sums the rounded quarters in quarter text order and restarts
    each year; the share divides by the year's sum of rounded quarters.
    """
    keys = ["year", "quarter"]
    sums = df.groupBy(*keys).agg(
        money_sum("revenue").alias("_revenue"),
        F.count("sale_id").alias("transactions"),
        F.count("revenue").alias("_priced"),
    )
    # Distinct reps in two aggregation steps of their own: mixed into the sums
    # above they would make Spark copy every row once per distinct aggregate.
    reps = (df.where(F.col("rep_name").isNotNull()).select(*keys, "rep_name").distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("active_reps")))
    grouped = (null_safe_join(sums, reps, keys, "left")
               .withColumn("active_reps", F.coalesce("active_reps", F.lit(0)).cast("long")))
    by_year = Window.partitionBy("year")
    to_date = by_year.orderBy("quarter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        grouped.select(
            "year",
            "quarter",
            as_double("_revenue").alias("quarterly_revenue"),
            "transactions",
            "active_reps",
            mean_rounded("_revenue", "_priced", 2).alias("avg_deal_size"),
            as_double(F.sum("_revenue").over(to_date)).alias("cumulative_revenue_ytd"),
            ratio_rounded("_revenue", F.sum("_revenue").over(by_year), 100, 1)
            .alias("pct_of_annual_revenue"),
        )
        .orderBy("year", "quarter")
    )


def rep_monthly_attainment(df: DataFrame) -> DataFrame:
    """Per (rep, region, year, month): actual, target, attainment and year to date.

    Attainment is actual x 100 / target to 1 place, half away from zero, from
    the exact sums; the year-to-date figures restart every year. The window
    runs over at most twelve monthly rows per rep and year.
    """
    keys = ["rep_name", "region", "year", "month"]
    monthly = df.groupBy(*keys).agg(
        money_sum("revenue").alias("_actual"),
        money_sum("target_revenue").alias("_target"),
    )
    to_date = (Window.partitionBy("rep_name", "region", "year").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_ytd = monthly.select(*keys, "_actual", "_target",
                              F.sum("_actual").over(to_date).alias("_ytd_actual"),
                              F.sum("_target").over(to_date).alias("_ytd_target"))
    return (with_ytd.select(
        *keys,
        as_double("_actual").alias("actual_revenue"),
        as_double("_target").alias("target_revenue"),
        ratio_rounded("_actual", "_target", 100, 1).alias("achievement_pct"),
        as_double("_ytd_actual").alias("ytd_actual_revenue"),
        as_double("_ytd_target").alias("ytd_target_revenue"),
        ratio_rounded("_ytd_actual", "_ytd_target", 100, 1).alias("ytd_achievement_pct"))
        .orderBy(*[F.asc_nulls_first(k) for k in keys]))
