"""Reps who start, stay or leave between any two quarters, from one stored summary per quarter.

A summary is a theta sketch of the reps who sold in the quarter: a fixed-size sample of their
hashes that can be united, intersected and subtracted. It is exact up to 16,384 reps; beyond
that, estimates are off by about 0.8% of the reps of both quarters. Loads add their rows
to the summaries, so sale rows are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.sources import versions

_LG_ENTRIES = 14


def take_in(rows: DataFrame, store: str) -> None:
    """Add the sales of a load to the summaries in ``store``, in one step. Rows that come again change nothing."""
    spark = rows.sparkSession
    new = rows.groupBy("year", "quarter").agg(F.theta_sketch_agg("rep_name", _LG_ENTRIES).alias("reps"))
    if versions.latest(spark, store):
        new = (versions.current(spark, store).unionByName(new).groupBy("year", "quarter")
                       .agg(F.theta_union_agg("reps", _LG_ENTRIES).alias("reps")))
    versions.publish(new, store)


def between_quarters(spark: SparkSession, store: str) -> DataFrame:
    """Kept, new and lost reps for every pair of quarters, the earlier one first."""
    quarters = versions.current(spark, store)
    a, b = (quarters.select(F.struct("year", "quarter").alias(f"{side}_at"), F.col("reps").alias(side)) for side in "ab")
    # One row per quarter on each side, however many sales there are.
    pairs = a.join(b, F.col("a_at") < F.col("b_at"))

    def reps(sketch):
        return F.round(F.theta_sketch_estimate(sketch)).cast("long")

    return pairs.select(
        F.col("a_at.year").alias("from_year"), F.col("a_at.quarter").alias("from_quarter"),
        F.col("b_at.year").alias("to_year"), F.col("b_at.quarter").alias("to_quarter"),
        reps(F.theta_intersection("a", "b")).alias("kept_reps"),
        reps(F.theta_difference("b", "a")).alias("new_reps"),
        reps(F.theta_difference("a", "b")).alias("lost_reps"))
