"""Streaming totals and loads: a restart resumes without losing or repeating a batch."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from salesengine.operators import analytics
from salesengine.operators.cleaning import split_feed
from salesengine.sources.tables import feed, sales
from salesengine.streaming import feed_load, totals
from tests.comparison import diff
from tests.conftest import data_dir


def _land(df, folder, lo, hi):
    # Land batches lo..hi-1 as a few files, each a run of batches.
    part = df.where((F.col("batch_id") >= lo) & (F.col("batch_id") < hi))
    part.repartitionByRange(3, "batch_id").write.mode("append").parquet(folder)


def test_region_totals_resume_after_stop(spark):
    raw = sales(spark, data_dir("odd"))
    root = tempfile.mkdtemp(prefix="salesengine-stream-")
    landing, sink, ckpt = (os.path.join(root, x) for x in ("landing", "sink", "ckpt"))
    _land(raw, landing, 0, 700)
    totals.stream_region_totals(spark, landing, sink, ckpt, max_files_per_trigger=2)
    _land(raw, landing, 700, 10**9)
    got = totals.stream_region_totals(spark, landing, sink, ckpt, max_files_per_trigger=2)
    # A run with nothing new must not count anything twice.
    again = totals.stream_region_totals(spark, landing, sink, ckpt, max_files_per_trigger=2)
    want = analytics.region_sales(raw)
    assert diff(got.toPandas(), want.toPandas(), ordered=True) is None
    assert diff(again.toPandas(), want.toPandas(), ordered=True) is None


def test_monthly_revenue_counts_late_rows(spark):
    raw = sales(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="salesengine-stream-")
    landing, sink, ckpt = (os.path.join(root, x) for x in ("landing", "sink", "ckpt"))
    _land(raw, landing, 0, 10**9)
    got = totals.stream_monthly_revenue(spark, landing, sink, ckpt, max_files_per_trigger=1)
    want = analytics.monthly_growth(raw).select("year", "month", "monthly_revenue", "transactions")
    assert diff(got.toPandas(), want.toPandas(), ordered=True) is None


def test_feed_load_resume_matches_batch_load(spark):
    export = feed(spark, data_dir("odd"))
    root = tempfile.mkdtemp(prefix="salesengine-stream-")
    landing, table, rejects, ckpt = (os.path.join(root, x) for x in ("landing", "raw", "rej", "ckpt"))
    _land(export, landing, 0, 1000)
    feed_load.load_feed_stream(spark, landing, table, rejects, ckpt, 2)
    _land(export, landing, 1000, 10**9)
    feed_load.load_feed_stream(spark, landing, table, rejects, ckpt, 2)
    got = feed_load.raw_table(spark, table)
    accepted, rejected = split_feed(export)
    assert got.exceptAll(accepted).count() == 0 and accepted.exceptAll(got).count() == 0
    assert spark.read.parquet(rejects).count() == rejected.count()
