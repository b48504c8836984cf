"""Summaries that loads add to: reps per quarter, and outlier fences per batch."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from salesengine.plans import batch_watch, rep_turnover
from salesengine.sources.tables import sales
from tests.conftest import data_dir


def test_turnover_of_small_quarters_is_exact(spark, tmp_path):
    rows = sales(spark, data_dir("sf0.01"))
    store = str(tmp_path / "store")
    for part in (rows.where("batch_id % 2 = 0"), rows.where("batch_id % 2 = 1"), rows.where("batch_id % 3 = 0")):
        rep_turnover.take_in(part, store)
    reps = rows.toPandas().groupby(["year", "quarter"]).rep_name.agg(set)
    got = {((r.from_year, r.from_quarter), (r.to_year, r.to_quarter)): (r.kept_reps, r.new_reps, r.lost_reps)
           for r in rep_turnover.between_quarters(spark, store).collect()}
    assert got == {(a, b): (len(reps[a] & reps[b]), len(reps[b] - reps[a]), len(reps[a] - reps[b]))
                   for a in reps.index for b in reps.index if a < b}


def test_turnover_of_large_quarters_is_close(spark, tmp_path):
    # Made up: the second quarter keeps 60,000 of 100,000 reps and gains 40,000.
    rows = spark.range(200_000).select(F.lit(2021).alias("year"), F.when(F.col("id") < 100_000, "Q1").otherwise("Q2").alias("quarter"),
                                       F.when(F.col("id") < 100_000, F.col("id")).otherwise(F.col("id") - 60_000).cast("string").alias("rep_name"))
    rep_turnover.take_in(rows, str(tmp_path / "store"))
    row = rep_turnover.between_quarters(spark, str(tmp_path / "store")).first()
    assert np.allclose([row.kept_reps, row.new_reps, row.lost_reps], [60_000, 40_000, 40_000], atol=0.05 * 140_000)


def check_batches(got, rows):
    """Quartile ranks within 1% of all values up to each batch, fences and outliers exact for them."""
    for r in got.itertuples():
        upto = np.sort(rows[rows.batch_id <= r.batch_id].units_sold.dropna().values)
        own = rows[rows.batch_id == r.batch_id]
        assert r.rows == len(own)
        if not len(upto):
            assert np.isnan([r.q1, r.q3, r.lower_fence, r.upper_fence]).all() and r.outliers == 0
            continue
        for value, share in ((r.q1, 0.25), (r.q3, 0.75)):
            first, last = np.searchsorted(upto, value, "left") + 1, np.searchsorted(upto, value, "right")
            slack = max(1, 0.01 * len(upto))
            assert first <= last and first - slack <= share * len(upto) <= last + slack
        assert (r.lower_fence, r.upper_fence) == (r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1))
        assert r.outliers == ((own.units_sold < r.lower_fence) | (own.units_sold > r.upper_fence)).sum()


def test_batches_are_judged_by_what_came_before(spark, tmp_path):
    rows, store = sales(spark, data_dir("sf0.01")), str(tmp_path / "store")
    middle = rows.approxQuantile("batch_id", [0.5], 0.01)[0]
    batch_watch.take_in(rows.where(F.col("batch_id") <= middle), store)
    early = batch_watch.judged(spark, store).toPandas()
    batch_watch.take_in(rows, store)
    got = batch_watch.judged(spark, store).toPandas()
    assert got.batch_id.is_unique and len(got) == rows.select("batch_id").distinct().count()
    check_batches(got, rows.toPandas())
    again = got[got.batch_id <= middle].sort_values("batch_id").reset_index(drop=True)
    assert again.equals(early.sort_values("batch_id").reset_index(drop=True))


def test_batches_without_units(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (1, None), (2, 5.0), (3, None)], "batch_id long, units_sold double")
    batch_watch.take_in(rows, str(tmp_path / "store"))
    check_batches(batch_watch.judged(spark, str(tmp_path / "store")).toPandas(), rows.toPandas())
