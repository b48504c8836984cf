"""Views over filled prescriptions: new and refill prescriptions, and patients who stay with a drug.

``prescriptions`` has one row per prescription with the master name of its drug. A patient
may fill very many of them, so rows are first grouped by day, which bounds what
one patient adds to a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesengine.operators.joins import lookup_join
from salesengine.operators.matching import match_names


def with_drug(fills: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each prescription once, with ``drug_name`` and ``drug_class`` of the drug that was typed.

    Both are null where the typed text matches no drug or several. Rows that repeat an
    ``rx_id`` are copies of one prescription.
    """
    once = fills.dropDuplicates(["rx_id"])
    typed = once.select(F.lit("drug").alias("kind"), F.col("drug_text").alias("typed"))
    matched = match_names(typed, catalog.select(F.lit("drug").alias("kind"), F.col("drug_name").alias("name")))
    drugs = matched.select(F.col("typed").alias("drug_text"), F.col("master_name").alias("drug_name"))
    classes = catalog.groupBy("drug_name").agg(F.min("drug_class").alias("drug_class"))
    return lookup_join(lookup_join(once, drugs, ["drug_text"]), classes, ["drug_name"])


def prescription_trend(prescriptions: DataFrame) -> DataFrame:
    """Per region, drug and month: all, new and refill prescriptions, and the drug's share of its class.

    A prescription is new on the first day on which its patient fills the drug anywhere.
    """
    daily = (prescriptions.groupBy("region", "drug_name", "drug_class", "patient_id", "filled_on")
                          .agg(F.count("*").alias("_rx")))
    first = F.min("filled_on").over(Window.partitionBy("drug_name", "patient_id"))
    monthly = (daily.withColumn("_new", F.when(F.col("filled_on") == first, F.col("_rx")).otherwise(0))
                    .groupBy("region", "drug_name", "drug_class", F.year("filled_on").alias("year"),
                             F.month("filled_on").alias("month"))
                    .agg(F.sum("_rx").alias("total_rx"), F.sum("_new").alias("new_rx")))
    of_class = F.sum("total_rx").over(Window.partitionBy("region", "drug_class", "year", "month"))
    return monthly.select("region", "drug_name", "drug_class", "year", "month", "total_rx", "new_rx",
                          (F.col("total_rx") - F.col("new_rx")).alias("refill_rx"),
                          (F.col("total_rx") * 100 / of_class).alias("share_pct"))


def _quarter_number(day: str) -> Column:
    return F.year(day) * 4 + F.quarter(day) - 1


def patient_retention(prescriptions: DataFrame) -> DataFrame:
    """Per drug and quarter in which patients started it: how many still fill it in each later quarter.

    Later quarters run up to the last one with prescriptions of any drug, those in
    which none of the patients was active included.
    """
    active = prescriptions.select("drug_name", "patient_id", _quarter_number("filled_on").alias("_at")).distinct()
    start = F.min("_at").over(Window.partitionBy("drug_name", "patient_id"))
    counts = (active.withColumn("_start", start).groupBy("drug_name", "_start", (F.col("_at") - F.col("_start")).alias("quarters_later"))
                    .agg(F.count("*").alias("active_patients")))
    last = active.agg(F.max("_at").alias("_last"))
    started = counts.where("quarters_later = 0").select("drug_name", "_start", F.col("active_patients").alias("new_patients"))
    grid = started.crossJoin(F.broadcast(last)).select(  # last is a single row
        "drug_name", "_start", "new_patients", F.explode(F.sequence(F.lit(0), F.col("_last") - F.col("_start"))).alias("quarters_later"))
    found = F.coalesce("active_patients", F.lit(0)).cast("long")
    return grid.join(counts, ["drug_name", "_start", "quarters_later"], "left").select(
        "drug_name", F.floor(F.col("_start") / 4).cast("int").alias("start_year"),
        F.concat(F.lit("Q"), (F.col("_start") % 4 + 1).cast("string")).alias("start_quarter"),
        "quarters_later", "new_patients", found.alias("active_patients"),
        (found * 100 / F.col("new_patients")).alias("retained_pct"))
