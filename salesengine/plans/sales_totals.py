"""Stored sales totals that take in new load batches and take back replaced sales.

A store folder holds, for each step that took in batches, the sales that became current
with it (each with the version that it replaced), the batches, and the totals after the
step. A step counts once it is published, so one that stopped half-way is done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.functions.money import as_double
from salesengine.sources import versions

KEYS = ["region", "drug_name", "year", "month"]
SALE = ("sale_id string, loaded_at timestamp, region string, drug_name string, year int, month int, "
        "units decimal(28,4), revenue decimal(18,2)")
# Sums are exact, so that taking a sale back leaves no trace of it.
TOTALS = ("region string, drug_name string, year int, month int, transactions bigint, priced bigint, counted bigint, "
          "units decimal(38,4), revenue decimal(38,2)")


def _stored(spark: SparkSession, store: str, name: str, schema: str, steps: list[int]) -> DataFrame:
    paths = [f"{store}/{name}/step={n}" for n in steps]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _sums(changes: DataFrame) -> DataFrame:
    names = ["transactions", "priced", "counted", "units", "revenue"]
    kinds = dict(field.split() for field in TOTALS.split(", "))
    return changes.groupBy(*KEYS).agg(*[F.sum(c).cast(kinds[c]).alias(c) for c in names])


def _change(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select(*KEYS, F.lit(sign).cast("long").alias("transactions"),
                       (sign * F.col("revenue").isNotNull().cast("long")).alias("priced"),
                       (sign * F.col("units").isNotNull().cast("long")).alias("counted"),
                       (sign * F.coalesce("units", F.lit(0))).cast("decimal(28,4)").alias("units"),
                       (sign * F.coalesce("revenue", F.lit(0))).cast("decimal(18,2)").alias("revenue"))


def take_in(spark: SparkSession, rows: DataFrame, store: str) -> None:
    """Bring the totals up to date with the rows of one or more load batches, as one step.

    Of each sale the row loaded last is current, whichever batch brings it. Rows that are
    not newer than the stored version, such as those of a batch that comes again, change
    nothing. Of the stored sales only those that come again are counted.
    """
    done = [*range(1, versions.latest(spark, store) + 1)]
    step = len(done) + 1
    version = F.struct("loaded_at", *KEYS, F.col("units_sold").cast("decimal(28,4)").alias("units"),
                       F.col("revenue").cast("decimal(18,2)").alias("revenue"))
    arrived = rows.groupBy("sale_id").agg(F.max(version).alias("new")).select("sale_id", "new.*")
    known = _stored(spark, store, "sales", SALE, done)
    before = (known.join(arrived.select("sale_id"), "sale_id", "left_semi").groupBy("sale_id")
                   .agg(F.max(F.struct(*known.columns[1:])).alias("replaced")))
    newer = F.col("replaced").isNull() | (F.col("loaded_at") > F.col("replaced.loaded_at"))
    folder = f"{store}/sales/step={step}"
    arrived.join(before, "sale_id", "left").where(newer).write.mode("overwrite").parquet(folder)
    taken = spark.read.parquet(folder)

    rows.select("batch_id").distinct().coalesce(1).write.mode("overwrite").parquet(f"{store}/batches/step={step}")
    changes = _change(taken, 1).unionByName(_change(taken.where("replaced IS NOT NULL").select("replaced.*"), -1))
    totals = _stored(spark, store, "totals", TOTALS, done[-1:]).unionByName(_sums(changes), allowMissingColumns=True)
    _sums(totals).where("transactions > 0").write.mode("overwrite").parquet(f"{store}/totals/step={step}")
    versions.commit(spark, store, step)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current sales, units and revenue per region, drug and month; units are null if none are known."""
    step = versions.latest(spark, store)
    stored = _stored(spark, store, "totals", TOTALS, [step] if step else [])
    return stored.select(*KEYS, "transactions", F.when(F.col("counted") > 0, F.col("units").cast("double")).alias("units"),
                         F.when(F.col("priced") > 0, as_double("revenue")).alias("revenue"))


def refresh(spark: SparkSession, sales: DataFrame, store: str, batches_per_step: int = 700) -> DataFrame:
    """Take in the batches of ``sales`` that the store lacks, lowest first, and return the totals.

    Each step is published before the next one starts. A restart goes on after the last.
    A step looks for its sales among all stored ones. So it takes in as many batches as the
    store holds, ``batches_per_step`` at least: then a long backlog reads no more stored sales
    than it has itself, in few steps.
    """
    store = store.rstrip("/")
    while True:
        steps = [*range(1, versions.latest(spark, store) + 1)]
        known = _stored(spark, store, "batches", "batch_id bigint", steps)
        missing = sales.select("batch_id").distinct().join(known, "batch_id", "left_anti")
        most = max(batches_per_step, known.count())
        first, last = missing.orderBy("batch_id").limit(most).agg(F.min("batch_id"), F.max("batch_id")).first()
        if last is None:
            return totals(spark, store)
        take_in(spark, sales.where(F.col("batch_id").between(first, last)).join(known, "batch_id", "left_anti"), store)
