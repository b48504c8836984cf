"""Planning views over clean sale rows: forecast, drivers of growth, shares, headcount, dashboard totals.

All take rows that have revenue. Each view groups the rows once and works on the
groups, which are as many as there are regions, drugs, reps and months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesengine.functions.money import as_double, cents, money_sum
from salesengine.operators.augment import MIDDLE_TIER, assign_tiers
from salesengine.operators.joins import null_safe_join


def _year_range(yearly: DataFrame) -> DataFrame:
    """One row with the first and last year."""
    return yearly.agg(F.min("year").alias("_first"), F.max("year").alias("_last"))


def revenue_forecast(clean: DataFrame) -> DataFrame:
    """Per region and drug, next year's revenue on the least-squares line through all past years.

    A year without sales counts as 0, so it adds nothing to the sums that the
    line is computed from and needs no row.
    """
    yearly = clean.groupBy("region", "drug_name", "year").agg(money_sum("revenue").alias("_revenue"))
    at = F.col("year") - F.col("_first")
    sums = null_safe_join(yearly, _year_range(yearly), []).groupBy("region", "drug_name", "_first", "_last").agg(
        F.sum("_revenue").alias("_sum"), F.sum(F.col("_revenue") * at).alias("_weighted"),
        F.sum(F.when(F.col("year") == F.col("_last"), F.col("_revenue"))).alias("_latest"))
    years = (F.col("_last") - F.col("_first") + 1).cast("double")
    slope = F.when(years > 1, 6 * (2 * as_double("_weighted") - (years - 1) * as_double("_sum"))
                   / (years * (years * years - 1))).otherwise(0.0)
    return sums.select(
        "region", "drug_name", (F.col("_last") + 1).cast("int").alias("forecast_year"),
        F.coalesce(as_double("_latest"), F.lit(0.0)).alias("last_revenue"), slope.alias("yearly_trend"),
        (as_double("_sum") / years + slope * (years + 1) / 2).alias("projected_revenue"))


def growth_drivers(clean: DataFrame) -> DataFrame:
    """Each drug's yearly revenue change, split into an effect of volume and one of price.

    Without units in either year there is no price to compare, and the whole
    change is volume.
    """
    yearly = clean.groupBy("drug_name", "year").agg(F.sum("units_sold").alias("units"),
                                                    money_sum("revenue").alias("revenue"))
    # Every year's sums count twice: as themselves and as the year before the next one.
    sides = F.inline(F.array(F.struct(F.col("year"), F.lit(False).alias("_before")),
                             F.struct((F.col("year") + 1).alias("year"), F.lit(True).alias("_before"))))

    def total(column: str, before: bool):
        found = F.sum(F.when(F.col("_before") == before, F.col(column)))
        return F.coalesce(found.cast("double"), F.lit(0.0))

    pairs = (yearly.select("drug_name", "units", "revenue", sides)
             .groupBy("drug_name", "year")
             .agg(total("units", False).alias("units"), total("units", True).alias("prev_units"),
                  total("revenue", False).alias("revenue"), total("revenue", True).alias("prev_revenue")))
    priced = (F.col("units") != 0) & (F.col("prev_units") != 0)
    change = F.col("revenue") - F.col("prev_revenue")
    price, before = F.col("revenue") / F.col("units"), F.col("prev_revenue") / F.col("prev_units")
    return (null_safe_join(pairs, _year_range(yearly), [])
            .where((F.col("year") > F.col("_first")) & (F.col("year") <= F.col("_last")))
            .select("drug_name", "year", "units", "prev_units", "revenue", "prev_revenue",
                    change.alias("revenue_change"),
                    F.when(priced, (F.col("units") - F.col("prev_units")) * before).otherwise(change)
                    .alias("volume_effect"),
                    F.when(priced, (price - before) * F.col("units")).otherwise(0.0).alias("price_effect")))


def market_share_trend(clean: DataFrame) -> DataFrame:
    """Monthly share of each drug in the units of its class and region, beside that of a year earlier."""
    keys = ["region", "drug_class", "drug_name", "year", "month"]
    monthly = clean.groupBy(*keys).agg(F.sum("units_sold").alias("units"))
    market = Window.partitionBy("region", "drug_class", "year", "month")
    shares = monthly.withColumn("class_units", F.sum("units").over(market)).withColumn(
        "share_pct", F.when(F.col("class_units") != 0, F.col("units") * 100 / F.col("class_units")))
    same_month = Window.partitionBy("region", "drug_class", "drug_name", "month").orderBy("year")
    year_ago = F.when(F.lag("year").over(same_month) == F.col("year") - 1, F.lag("share_pct").over(same_month))
    return shares.select(*keys, "units", "class_units", "share_pct", year_ago.alias("share_year_ago_pct"))


def territory_headcount(clean: DataFrame, roster: DataFrame, territories: DataFrame) -> DataFrame:
    """Reps and revenue per territory, and the reps it would have if they followed revenue.

    The present number of reps is shared out by largest remainders, in exact
    arithmetic. The territories are ranked together, one row each.
    """
    reps = roster.groupBy("region").agg(F.count(F.lit(1)).alias("reps"))
    revenue = clean.groupBy("region").agg(money_sum("revenue").alias("_revenue"))
    found = (territories.select("region").distinct().join(reps, "region", "left").join(revenue, "region", "left")
             .select("region", F.coalesce("reps", F.lit(0)).alias("reps"),
                     F.coalesce("_revenue", F.lit(0).cast("decimal(28,2)")).alias("_revenue"))
             .withColumn("_weight", F.greatest(cents("_revenue"), F.lit(0).cast("decimal(38,0)"))))
    totals = found.agg(F.sum("reps").alias("_all_reps"), F.sum("_weight").alias("_all_weight"))
    product = (F.col("_weight") * F.col("_all_reps")).cast("decimal(38,0)")
    left = F.when(F.col("_all_weight") > 0, F.pmod(product, F.col("_all_weight")))
    quotas = null_safe_join(found, totals, []).withColumn("_left", left).withColumn(
        "_whole", ((product - F.col("_left")) / F.col("_all_weight")).cast("long"))
    everywhere = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.desc("_left"), "region"))
    spare = F.col("_all_reps") - F.sum("_whole").over(everywhere)
    suggested = F.coalesce(F.col("_whole") + (place <= spare).cast("long"), F.col("reps"))
    return quotas.withColumn("suggested_reps", suggested).select(
        "region", "reps", as_double("_revenue").alias("revenue"),
        F.when(F.col("reps") > 0, as_double("_revenue") / F.col("reps")).alias("revenue_per_rep"),
        "suggested_reps", (F.col("suggested_reps") - F.col("reps")).alias("change"))


def dashboard_cube(clean: DataFrame) -> DataFrame:
    """Totals for every combination of year, region and drug class, with null for all values together.

    Rows are first summed per rep, so that the subtotals multiply those sums and not the sales.
    """
    slicers = ["year", "region", "drug_class"]
    per_rep = clean.groupBy(*slicers, "rep_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("units_sold").alias("_units"), money_sum("revenue").alias("_revenue"))
    return per_rep.cube(*slicers).agg(
        F.sum("_rows").alias("transactions"), F.sum("_units").alias("units"),
        as_double(F.sum("_revenue")).alias("revenue"), F.countDistinct("rep_name").alias("active_reps"),
    ).where("transactions > 0")


def target_by_tier(performance: DataFrame, roster: DataFrame) -> DataFrame:
    """Per tier, the reps who meet their target and the attainment of all its reps.

    ``performance`` has one row per rep, as ``rep_performance`` returns it. A rep
    who is not on the roster under the same name and region has the middle tier.
    """
    tiers = (assign_tiers(roster).join(roster.select("rep_id", "rep_name"), "rep_id")
             .groupBy("rep_name", "region").agg(F.min_by("tier", "rep_id").alias("tier")))
    reps = performance.join(tiers, ["rep_name", "region"], "left").withColumn(
        "tier", F.coalesce("tier", F.lit(MIDDLE_TIER)))
    sums = reps.groupBy("tier").agg(
        F.count(F.lit(1)).alias("reps"), F.count_if(F.col("performance_status") == "Target Met").alias("reps_met"),
        money_sum("actual_revenue").alias("_actual"), money_sum("target_revenue").alias("_target"))
    return sums.select(
        "tier", "reps", "reps_met", (F.col("reps_met") * 100 / F.col("reps")).alias("met_pct"),
        F.when(F.col("_target") != 0, as_double("_actual") * 100 / as_double("_target")).alias("achievement_pct"))
