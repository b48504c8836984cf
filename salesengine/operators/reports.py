"""Follow-up results of the analyses and the tables behind the charts.

Follow-ups take the output of an analysis; chart tables aggregate the sale
rows directly. All work on grouped rows, whose number is bounded by the
number of regions, months, drugs or reps, never by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesengine.functions.calendar import month_label
from salesengine.functions.money import as_double, money, money_sum, pct_change, ratio_rounded
from salesengine.operators.analytics import performance_status


def region_extremes(by_region: DataFrame) -> DataFrame:
    """Best and weakest region of a per-region sales result.

    Among equal revenues the best is the smallest name and the weakest the
    largest; with one region both rows name it.
    """
    rows = by_region.where(F.col("total_revenue").isNotNull())
    cols = ["region", "total_revenue", "revenue_share_pct"]
    best = rows.orderBy(F.desc("total_revenue"), F.asc_nulls_first("region")).limit(1)
    weakest = rows.orderBy(F.asc("total_revenue"), F.desc_nulls_last("region")).limit(1)
    return (best.select(F.lit("best").alias("position"), *cols)
            .unionByName(weakest.select(F.lit("weakest").alias("position"), *cols)))


def leading_drug(top_drugs: DataFrame) -> DataFrame:
    """Among the regional number-one drugs, the one with the highest summed revenue.

    Every rank-1 row counts, ties included; ties on the sum go to the smallest
    drug name. Also returns how many regions the drug leads.
    """
    led = (top_drugs.where(F.col("rank") == 1)
           .groupBy("drug_name")
           .agg(money_sum("total_revenue").alias("_led"), F.count(F.lit(1)).alias("regions_led")))
    return (led.orderBy(F.desc_nulls_last("_led"), F.asc_nulls_first("drug_name")).limit(1)
            .select("drug_name", as_double("_led").alias("led_revenue"), "regions_led"))


def recent_months(growth: DataFrame, n: int = 18) -> DataFrame:
    """The n latest months of a monthly growth result, oldest first.

    Growth was computed over the full history, so the first kept month keeps
    its previous-month value.
    """
    return (growth.orderBy(F.desc("year"), F.desc("month")).limit(n)
            .orderBy("year", "month"))


def growth_stats(growth: DataFrame) -> DataFrame:
    """Plain mean of the rounded growth rates and the best and worst month.

    Months without growth are skipped; ties go to the earliest month. One row,
    all null when no month has growth.
    """
    rows = growth.where(F.col("mom_growth_pct").isNotNull())
    g = F.col("mom_growth_pct")
    month = F.struct("year", "month", g.alias("pct"))
    best = F.max_by(month, F.struct(g, -F.col("year"), -F.col("month")))
    worst = F.min_by(month, F.struct(g, F.col("year"), F.col("month")))
    stats = rows.agg(
        F.sum(money(g)).alias("_sum"),
        F.count(g).alias("_n"),
        best.alias("_best"),
        worst.alias("_worst"),
    )
    return stats.select(
        (as_double("_sum") / F.col("_n").cast("double")).alias("mean_growth_pct"),
        F.col("_best.year").alias("best_year"),
        F.col("_best.month").alias("best_month"),
        F.col("_best.pct").alias("best_growth_pct"),
        F.col("_worst.year").alias("worst_year"),
        F.col("_worst.month").alias("worst_month"),
        F.col("_worst.pct").alias("worst_growth_pct"),
    )


def status_distribution(performance: DataFrame) -> DataFrame:
    """Number and percent of reps per performance status; empty statuses omitted."""
    counts = performance.groupBy("performance_status").agg(F.count(F.lit(1)).alias("reps"))
    total = F.sum("reps").over(Window.partitionBy())
    return (counts.select(
        "performance_status", "reps",
        ((F.col("reps") * 100).cast("double") / total.cast("double")).alias("pct"))
        .orderBy(F.desc("reps"), F.asc_nulls_first("performance_status")))


def rep_extremes(performance: DataFrame) -> DataFrame:
    """Highest and lowest attainment with the rep holding it.

    Reps without attainment are skipped; ties go to the smallest
    (rep_name, manager, region).
    """
    rows = performance.where(F.col("achievement_pct").isNotNull())
    keys = [F.asc_nulls_first(k) for k in ("rep_name", "manager", "region")]
    cols = ["rep_name", "manager", "region", "achievement_pct"]
    high = rows.orderBy(F.desc("achievement_pct"), *keys).limit(1)
    low = rows.orderBy(F.asc("achievement_pct"), *keys).limit(1)
    return (high.select(F.lit("highest").alias("position"), *cols)
            .unionByName(low.select(F.lit("lowest").alias("position"), *cols)))


def yoy_from_quarters(quarters: DataFrame) -> DataFrame:
    """Yearly sums of the rounded quarterly revenues with growth on the year before."""
    yearly = quarters.groupBy("year").agg(money_sum("quarterly_revenue").alias("_revenue"))
    previous = F.lag("_revenue").over(Window.orderBy("year"))
    return (yearly.select(
        "year",
        as_double("_revenue").alias("yearly_revenue"),
        pct_change("_revenue", previous).alias("yoy_growth_pct"))
        .orderBy("year"))


def region_revenue_vs_mean(df: DataFrame) -> DataFrame:
    """Region revenue in millions, smallest first, with the mean of the region totals."""
    totals = df.groupBy("region").agg(money_sum("revenue").alias("_revenue"))
    everything = Window.partitionBy()
    mean = (as_double(F.sum("_revenue").over(everything))
            / F.count(F.lit(1)).over(everything).cast("double"))
    return (totals.select(
        "region",
        (as_double("_revenue") / F.lit(1_000_000.0)).alias("revenue_millions"),
        (mean / F.lit(1_000_000.0)).alias("mean_millions"))
        .orderBy("revenue_millions", F.asc_nulls_first("region")))


def monthly_trend(df: DataFrame) -> DataFrame:
    """Revenue per (year, month) with the month's name and a fourth-quarter flag."""
    return (df.groupBy("year", "month").agg(money_sum("revenue").alias("_revenue"))
            .select("year", "month",
                    month_label("month").alias("month_label"),
                    as_double("_revenue").alias("revenue"),
                    (F.col("month") >= 10).alias("is_q4"))
            .orderBy("year", "month"))


def top_drugs_overall(df: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue (drug, class) pairs, classes numbered by first appearance.

    Ties at the cut go to the smaller (drug_name, drug_class). Spark keeps only
    k rows per partition before the final merge.
    """
    totals = df.groupBy("drug_name", "drug_class").agg(money_sum("revenue").alias("_revenue"))
    order = [F.desc_nulls_last("_revenue"), F.asc_nulls_first("drug_name"),
             F.asc_nulls_first("drug_class")]
    top = totals.orderBy(*order).limit(k)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    first_seen = F.min("position").over(Window.partitionBy("drug_class"))
    with_first = numbered.withColumn("_first", first_seen)
    class_number = F.dense_rank().over(Window.orderBy("_first")).cast("int")
    return (with_first.select(
        "position", "drug_name", "drug_class",
        as_double("_revenue").alias("revenue"),
        class_number.alias("class_number"))
        .orderBy("position"))


def class_share(df: DataFrame) -> DataFrame:
    """Revenue per drug class with its percent of the total, half to even, largest first."""
    totals = df.groupBy("drug_class").agg(money_sum("revenue").alias("_revenue"))
    total = F.sum("_revenue").over(Window.partitionBy())
    return (totals.select(
        "drug_class",
        as_double("_revenue").alias("revenue"),
        ratio_rounded("_revenue", total, 100, 1, "half_even").alias("share_pct"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("drug_class")))


def rep_achievement(df: DataFrame) -> DataFrame:
    """Per (rep, region): attainment from unrounded sums, half to even, with a band.

    Lowest attainment first, reps without attainment before all others.
    """
    totals = df.groupBy("rep_name", "region").agg(
        money_sum("revenue").alias("_actual"),
        money_sum("target_revenue").alias("_target"),
    )
    pct = ratio_rounded("_actual", "_target", 100, 1, "half_even")
    return (totals.select(
        "rep_name", "region",
        as_double("_actual").alias("actual"),
        as_double("_target").alias("target"),
        pct.alias("achievement_pct"))
        .withColumn("band", performance_status("achievement_pct"))
        .orderBy(F.asc_nulls_first("achievement_pct"), F.asc_nulls_first("rep_name"),
                 F.asc_nulls_first("region")))


def yoy_growth(df: DataFrame) -> DataFrame:
    """Yearly revenue of the sale rows with unrounded growth on the year before."""
    yearly = df.groupBy("year").agg(money_sum("revenue").alias("_revenue"))
    previous = F.lag("_revenue").over(Window.orderBy("year"))
    return (yearly.select(
        "year",
        as_double("_revenue").alias("total_revenue"),
        pct_change("_revenue", previous).alias("yoy_growth_pct"))
        .orderBy("year"))
