"""Approximate statistics stay within their stated error of the exact values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from salesengine.operators import approx
from salesengine.plans import jobs
from tests.conftest import data_dir


def test_fences_within_rank_error(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/rx_txn.parquet")
    got = {r.column_name: r for r in jobs.approx_outlier_fences(spark, data_dir("sf0.01")).collect()}
    pdf = df.select("units_sold", "unit_price", "revenue").toPandas()
    for col, row in got.items():
        values = np.sort(pdf[col].dropna().values)
        n = len(values)
        for q, p in ((row.q1, 0.25), (row.q3, 0.75)):
            lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
            assert lo <= p * n + 0.001 * n + 1 and hi >= p * n - 0.001 * n - 1
        assert row.iqr == row.q3 - row.q1
        outside = ((values < row.lower_fence) | (values > row.upper_fence)).sum()
        assert row.outliers == outside


def test_distinct_reps_close_to_exact(spark):
    df = spark.read.parquet(f"{data_dir('odd')}/rx_txn.parquet")
    got = approx.approx_distinct_by_group(df, "rep_name", ["year", "quarter"])
    exact = df.groupBy("year", "quarter").agg(F.countDistinct("rep_name").alias("x"), F.count("*").alias("t"))
    rows = got.join(exact, ["year", "quarter"]).collect()
    assert rows and all(r.transactions == r.t for r in rows)
    assert all((r.active_reps == r.x) if r.x <= 100 else abs(r.active_reps - r.x) <= 0.05 * r.x for r in rows)


def test_median_price_rank(spark):
    df = spark.read.parquet(f"{data_dir('odd')}/rx_txn.parquet")
    got = approx.approx_median_by_group(df).collect()
    pdf = df.select("drug_name", "unit_price").toPandas()
    for r in got:
        values = np.sort(pdf[pdf.drug_name == r.drug_name].unit_price.dropna().values)
        assert r.priced_rows == len(values)
        if len(values) == 0:
            assert r.median_price is None
            continue
        rank = np.searchsorted(values, r.median_price, "left")
        assert abs(rank - len(values) / 2) <= max(1, 0.01 * len(values)) + 1
