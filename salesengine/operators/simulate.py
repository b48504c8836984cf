"""A synthetic sale table from the master data, with season, region, tier and yearly growth built in.

Every draw is a hash of the sale's number and a seed, so the same seed gives the same
rows under any partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesengine.functions.hashing import normal_draw, uniform_between, uniform_draw
from salesengine.functions.labels import sale_id_label
from salesengine.functions.rounding import round_half_even
from salesengine.operators.augment import assign_tiers, place_draws, shift_dates, target_multiplier
from salesengine.operators.joins import lookup_join
from salesengine.schema import BUSINESS_COLUMNS


def _drawn(rows: DataFrame, choices: DataFrame, parent: str, seed: int, out: str) -> DataFrame:
    """An even draw for each row among the ``choice`` values of its parent."""
    return place_draws(rows.withColumn("_u", uniform_draw("_number", seed, out)), parent,
                       choices.withColumn("weight", F.lit(1.0)), out)


def _factor(name: str) -> Column:
    return F.coalesce(name, F.lit(1.0))


def simulate_sales(roster: DataFrame, catalog: DataFrame, territories: DataFrame, seasons: DataFrame,
                   years: DataFrame, sales_per_rep: int = 250, seed: int = 42,
                   first_day: dt.date = dt.date(2020, 1, 1), last_day: dt.date = dt.date(2024, 12, 30)) -> DataFrame:
    """Sales with the business columns: ``sales_per_rep`` times as many as the roster has rows.

    Day, drug and region are drawn evenly, then a rep of the region and a price within the
    drug's range. Regions without reps get no sales. Units follow a normal draw times all
    factors; a factor that is missing counts as 1. Without reps in any territory there are no sales.
    """
    everywhere = F.lit("all").alias("_all")
    staffed = territories.join(roster.select("region").distinct(), "region", "left_semi")
    if staffed.isEmpty() or catalog.isEmpty():
        sales_per_rep = 0
    numbers = roster.sparkSession.range(1, roster.count() * sales_per_rep + 1).select(F.col("id").alias("_number"), everywhere)
    rows = shift_dates(numbers.withColumn("date", F.lit(first_day)), "date", 0, (last_day - first_day).days + 1,
                       seed, "_number")
    rows = _drawn(rows, catalog.select(everywhere, F.col("drug_name").alias("choice")), "_all", seed, "drug_name")
    rows = _drawn(rows, staffed.select(everywhere, F.col("region").alias("choice")), "_all", seed, "region")
    rows = _drawn(rows, roster.select("region", F.col("rep_id").alias("choice")), "region", seed, "rep_id")
    rows = rows.withColumns({"year": F.year("date"), "month": F.month("date"),
                             "quarter": F.concat(F.lit("Q"), F.quarter("date").cast("string"))})

    reps = roster.select("rep_id", "rep_name").join(assign_tiers(roster).select("rep_id", "tier"), "rep_id")
    rows = lookup_join(rows, catalog.select("drug_name", "drug_class", "price_min", "price_max"), ["drug_name"])
    rows = lookup_join(rows, territories.select("region", "manager", F.col("factor").alias("_region")), ["region"])
    rows = lookup_join(rows, reps, ["rep_id"])
    rows = lookup_join(rows, seasons.groupBy("drug_class", "month").agg(F.max("factor").alias("_season")), ["drug_class", "month"])
    rows = lookup_join(rows, years.select("year", F.col("factor").alias("_year")), ["year"])

    base = F.greatest(F.lit(10.0), F.floor(normal_draw("_number", seed, 100, 30, "units")).cast("double"))
    units = (base * _factor("_season") * _factor("_region") * _factor("_year") * F.col("tier")
             * uniform_between("_number", seed, 0.85, 1.15, "units_noise"))
    price = F.col("price_min") + uniform_draw("_number", seed, "price") * (F.col("price_max") - F.col("price_min"))
    target = F.col("revenue") * target_multiplier("tier") * uniform_between("_number", seed, 0.92, 1.08, "target")
    return (rows.withColumns({"sale_id": sale_id_label("_number"),
                              "channel": F.when(uniform_draw("_number", seed, "channel") < 0.4, "Hospital").otherwise("Pharmacy"),
                              "units_sold": F.greatest(F.lit(5.0), F.floor(units).cast("double")),
                              "unit_price": round_half_even(price, 2)})
                .withColumn("revenue", round_half_even(F.col("units_sold") * F.col("unit_price"), 2))
                .withColumn("target_revenue", round_half_even(target, 2))
                .select(*BUSINESS_COLUMNS))
