"""Seeded augmentation: determinism under repartitioning and statistical promises."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesengine.operators import augment
from tests.builders import sale, sales_frame


def _many_sales(spark, n=200_000):
    ids = spark.range(n).select(F.format_string("TXN-%07d", "id").alias("sale_id"))
    return ids.select("sale_id", F.lit(dt.datetime(2024, 1, 1)).alias("loaded_at"),
                      F.lit(1000.0).alias("revenue"))


def test_noise_is_uniform_and_partition_free(spark):
    df = _many_sales(spark)
    out = augment.add_noise(df, "revenue", 0.92, 1.08, 42)
    stats = out.agg(F.avg("noise").alias("m"), F.min("noise").alias("lo"), F.max("noise").alias("hi")).first()
    assert abs(stats.m - 1.0) < 0.002 and stats.lo >= 0.92 and stats.hi < 1.08
    tenths = out.groupBy(F.floor((F.col("noise") - 0.92) / 0.016).alias("b")).count().collect()
    assert len(tenths) == 10
    assert all(abs(r["count"] / 200_000 - 0.1) < 0.01 for r in tenths)
    again = augment.add_noise(df.repartition(17).sortWithinPartitions(F.rand(1)), "revenue", 0.92, 1.08, 42)
    assert out.exceptAll(again).count() == 0


def test_category_weights(spark):
    out = augment.assign_category(_many_sales(spark), ["Hospital", "Pharmacy"], [0.4, 0.6], 42)
    share = out.agg(F.avg((F.col("assigned_channel") == "Hospital").cast("double"))).first()[0]
    assert abs(share - 0.4) < 0.01


def test_tiers(spark):
    roster = spark.createDataFrame(
        [(1, "A", "N", 5, None), (2, "B", "N", 1, None), (3, "C", "N", 5, None), (4, "D", "S", 2, None)],
        "rep_id long, rep_name string, region string, position long, hired_on date")
    tiers = {r.rep_id: r.tier for r in augment.assign_tiers(roster).collect()}
    assert tiers == {2: 1.5, 1: 1.0, 3: 0.7, 4: 1.5}


def test_fault_counts_are_exact_and_disjoint(spark):
    rows = [sale(f"S{i:03d}", units_sold=10.0, unit_price=5.0) for i in range(80)]
    rows += [rows[0], rows[0]]  # exact copies
    base = (sales_frame(spark, rows)
            .withColumn("loaded_at", F.lit(dt.datetime(2024, 1, 1)))
            .withColumn("batch_id", F.lit(1).cast("long")))
    out = augment.inject_faults_counts(base, 99)
    assert out.count() == base.count() + 10
    assert out.where(F.col("units_sold").isNull()).count() == 20
    assert out.where(F.col("unit_price").isNull()).count() == 15
    assert out.where(F.col("units_sold") >= 6000).count() == 5
    shuffled = base.repartition(5)
    again = augment.inject_faults_counts(shuffled, 99)
    assert out.exceptAll(again).count() == 0 and again.exceptAll(out).count() == 0


def test_fault_rates_keep_every_row(spark):
    df = _many_sales(spark, 100_000).withColumns({
        "units_sold": F.lit(10.0), "unit_price": F.lit(100.0)})
    out = augment.inject_faults_rates(
        df.select("sale_id", F.lit(None).cast("date").alias("date"), F.lit(2024).alias("year"),
                  F.lit(1).alias("month"), F.lit("Q1").alias("quarter"), F.lit("A").alias("drug_name"),
                  F.lit("X").alias("drug_class"), F.lit("N").alias("region"), F.lit("H").alias("channel"),
                  F.lit("R").alias("rep_name"), F.lit("M").alias("manager"), "units_sold", "unit_price",
                  "revenue", F.col("revenue").alias("target_revenue"), "loaded_at",
                  F.lit(1).cast("long").alias("batch_id")), 99)
    n = out.count()
    assert abs((n - 100_000) / 100_000 - 0.002) < 0.001
    assert abs(out.where(F.col("units_sold").isNull()).count() / 100_000 - 0.004) < 0.001


def test_factor_per_rep(spark):
    rows = sales_frame(spark, [sale("1", rep_name="A", units_sold=100.0), sale("2", rep_name="B", units_sold=100.0)])
    rows = rows.withColumn("loaded_at", F.lit(None).cast("timestamp"))
    ones = [rows.select(*keys, F.lit(1.0).alias("factor")).distinct()
            for keys in (["drug_class", "month"], ["region"], ["year"])]
    reps = spark.createDataFrame([("A", 1.5)], "rep_name string, factor double")
    got = {r.sale_id: r.adjusted_units for r in augment.apply_factors(rows, *ones, reps=reps).collect()}
    assert got == {"1": 150.0, "2": 100.0}


def test_normal_noise_has_its_mean_and_spread(spark):
    rows = spark.range(20_000).selectExpr("string(id) AS sale_id", "timestamp(NULL) AS loaded_at", "100D AS revenue")
    mean, spread = augment.add_noise(rows, low=1.0, high=0.1, dist="normal").agg(
        F.avg("noise"), F.stddev("noise")).first()
    assert abs(mean - 1.0) < 0.005 and abs(spread - 0.1) < 0.005
