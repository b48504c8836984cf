"""Judges each load batch by the outlier fences of everything loaded up to then.

A store keeps a quantile sketch of every batch, a few kilobytes each. The fences for a new batch
come from its own sketch merged with those of all earlier batches, so earlier rows are not
read again. Ranks are off by about 0.2%. Judgements are stored, and later loads leave them as
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesengine.operators.joins import lookup_join
from salesengine.sources import versions

_SKETCH_SIZE = 2000
SKETCHES = "batch_id bigint, rows bigint, sketch binary"
JUDGED = ("batch_id bigint, rows bigint, q1 double, q3 double, lower_fence double, upper_fence double, "
          "outliers bigint")


def _stored(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    paths = [f"{store}/{name}/step={n}" for n in range(1, versions.latest(spark, store) + 1)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def take_in(rows: DataFrame, store: str, value: str = "units_sold", k: float = 1.5) -> None:
    """Judge the batches of ``rows`` that the store doesn't know yet, as one published step.

    A batch counts as complete: rows that come later under a known ``batch_id`` are left out.
    """
    spark = rows.sparkSession
    step = versions.latest(spark, store) + 1
    known = _stored(spark, store, "sketches", SKETCHES)
    new = rows.select("batch_id", value).join(known.select("batch_id"), "batch_id", "left_anti")
    folder = f"{store}/sketches/step={step}"
    (new.groupBy("batch_id").agg(F.count("*").alias("rows"), F.kll_sketch_agg_double(value, _SKETCH_SIZE).alias("sketch"))
        .write.mode("overwrite").parquet(folder))
    added = spark.read.schema(SKETCHES).parquet(folder)

    # In one task, over one small row per batch.
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = (known.withColumn("_new", F.lit(False)).unionByName(added.withColumn("_new", F.lit(True)))
                   .withColumn("_all", F.kll_merge_agg_double("sketch", _SKETCH_SIZE).over(upto)).where("_new"))
    # A sketch without values has no quantiles to ask for.
    filled = F.when(F.kll_sketch_get_n_double("_all") > 0, F.col("_all"))
    width = F.col("q3") - F.col("q1")
    fences = (merged.select("batch_id", "rows", F.kll_sketch_get_quantile_double(filled, F.lit(0.25)).alias("q1"),
                            F.kll_sketch_get_quantile_double(filled, F.lit(0.75)).alias("q3"))
                    .withColumns({"lower_fence": F.col("q1") - k * width, "upper_fence": F.col("q3") + k * width}))
    fences.write.mode("overwrite").parquet(f"{store}/fences/step={step}")
    fences = spark.read.parquet(f"{store}/fences/step={step}")

    outside = (F.col(value) < F.col("lower_fence")) | (F.col(value) > F.col("upper_fence"))
    outliers = (lookup_join(new, fences.drop("rows"), ["batch_id"], "inner").groupBy("batch_id")
                .agg(F.count_if(outside).alias("outliers")))
    fences.join(outliers, "batch_id").write.mode("overwrite").parquet(f"{store}/judged/step={step}")
    versions.commit(spark, store, step)


def judged(spark: SparkSession, store: str) -> DataFrame:
    """Every batch with the fences it was judged by and its rows outside them."""
    return _stored(spark, store, "judged", JUDGED)
