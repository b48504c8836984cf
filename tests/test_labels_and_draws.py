"""Labels, draws within a parent group and seeded date offsets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesengine.functions import labels
from salesengine.operators import augment


def test_labels(spark):
    df = spark.createDataFrame([(42, 1234567.891, 4.25, -36.5, ["a", "b"]),
                                (123456, 5.0, 0.0, None, [])],
                               "n long, amount double, up double, down double, items array<string>")
    out = df.select(labels.sale_id_label("n").alias("id"), labels.money_label("amount").alias("money"),
                    labels.millions_label("amount").alias("m"), labels.percent_label("up").alias("up"),
                    labels.percent_label("down").alias("down"), labels.joined_list("items").alias("j")).collect()
    assert [tuple(r) for r in out] == [
        ("TXN-00042", "INR 1,234,567.89", "1.2M", "+4.3%", "-36.5%", "a, b"),
        ("TXN-123456", "INR 5.00", "0.0M", "+0.0%", None, ""),
    ]


def test_assign_within_parent(spark):
    sales = spark.range(60_000).select(F.format_string("S%06d", "id").alias("sale_id"),
                                       F.when(F.col("id") % 3 == 0, "North").otherwise("South").alias("region"))
    # Made-up rep choices per region.
    choices = spark.createDataFrame([("North", "Ann", 1.0), ("North", "Bo", 3.0), ("South", "Cy", 1.0)],
                                    "region string, choice string, weight double")
    out = augment.assign_within(sales, "region", choices, 7, out="rep")
    shares = {(r.region, r.rep): r["count"] for r in out.groupBy("region", "rep").count().collect()}
    assert set(shares) == {("North", "Ann"), ("North", "Bo"), ("South", "Cy")}
    north = shares[("North", "Ann")] + shares[("North", "Bo")]
    assert abs(shares[("North", "Ann")] / north - 0.25) < 0.02
    again = augment.assign_within(sales.repartition(7), "region", choices, 7, out="rep")
    assert out.exceptAll(again).count() == 0


def test_shift_dates(spark):
    df = spark.range(5000).select(F.format_string("S%05d", "id").alias("sale_id"),
                                  F.lit(dt.date(2024, 1, 1)).alias("date"))
    out = augment.shift_dates(df, "date", 30, 400, 5, out="loaded_on")
    days = out.select(F.datediff("loaded_on", "date").alias("d")).agg(F.min("d"), F.max("d")).first()
    assert days[0] >= 30 and days[1] < 400


def test_assign_within_zero_weights_and_missing_parent(spark):
    sales = spark.range(3000).select(F.format_string("S%05d", "id").alias("sale_id"),
                                     F.when(F.col("id") % 2 == 0, "North").otherwise("West").alias("region"))
    # Made-up choices: one with zero weight, and no choices at all for West.
    choices = spark.createDataFrame([("North", "Ann", 0.0), ("North", "Bo", 2.0)],
                                    "region string, choice string, weight double")
    out = augment.assign_within(sales, "region", choices, 3, out="rep")
    got = {(r.region, r.rep): r["count"] for r in out.groupBy("region", "rep").count().collect()}
    assert got == {("North", "Bo"): 1500, ("West", None): 1500}


def test_draws_on_the_edge_between_two_weights_keep_their_row(spark):
    choices = spark.createDataFrame([("R", c, 0.1) for c in "abcd"] + [("R", "e", 0.0)],
                                    "region string, choice string, weight double")
    rows = spark.createDataFrame([("R", u) for u in (0.0, 0.25, 0.5, 0.75, 1 - 2**-53)] + [("none", 0.5)],
                                 "region string, _u double")
    got = [r.rep for r in augment.place_draws(rows, "region", choices, "rep").orderBy(F.desc("region"), "rep").collect()]
    assert len(got) == 6 and got.count(None) == 1 and set("abcd") >= set(got) - {None}


def test_many_choices_do_not_multiply_the_rows(spark):
    choices = spark.range(50_000).selectExpr("'R' AS region", "id AS choice", "1.0D + id % 3 AS weight")
    rows = spark.range(20_000).selectExpr("'R' AS region", "id AS sale_id")
    assert augment.assign_within(rows, "region", choices, out="rep").where("rep IS NOT NULL").count() == 20_000
