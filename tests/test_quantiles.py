"""Exact quantiles against NumPy and Spark's percentile, under any partitioning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from salesengine.operators import quantiles
from salesengine.operators.quantiles import exact_quantiles


def _frame(spark, n=5000, seed=3):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c", None], n),
                        "v": np.round(rng.gamma(2.0, 150.0, n), 2)})
    pdf.loc[rng.integers(0, n, 40), "v"] = np.nan
    # A hot value holding a third of all rows.
    pdf.loc[: n // 3, "v"] = 42.0
    return spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g string, v double")


def test_matches_numpy_and_spark_percentile(spark):
    df = _frame(spark)
    probs = [0.25, 0.5, 0.75, 0.1, 0.9]
    mine = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    spark_pct = {r.g: r.p for r in df.groupBy("g").agg(F.percentile("v", probs).alias("p")).collect()}
    assert mine == spark_pct
    pdf = df.toPandas()
    for g, sub in pdf.groupby("g", dropna=False):
        key = None if (isinstance(g, float) and np.isnan(g)) else g
        want = np.quantile(sub.v.dropna().values, probs)
        assert np.allclose(mine[key], want, rtol=1e-12)


def test_partitioning_does_not_change_the_result(spark):
    df = _frame(spark)
    a = exact_quantiles(df, "v", [0.25, 0.75], by=["g"], accuracy=7).orderBy("g").collect()
    b = exact_quantiles(df.repartition(13, "v"), "v", [0.25, 0.75], by=["g"]).orderBy("g").collect()
    assert a == b


def test_small_cases(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    row = exact_quantiles(df, "v", [0.25, 0.75]).first()
    assert (row.q0, row.q1, row.n) == (1.75, 5.5, 4)
    one = exact_quantiles(spark.createDataFrame([(3.0,)], "v double"), "v", [0.5]).first()
    assert one.q0 == 3.0


def test_one_far_value_and_signs(spark):
    values = [-5.5, -1.0, 0.0, *(i / 100 for i in range(3000)), 1e12]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for accuracy in (2, 100, 10_000):
        row = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.999, 1.0], accuracy=accuracy).first()
        assert [*row][1:] == df.agg(F.percentile("v", [0.0, 0.25, 0.5, 0.999, 1.0])).first()[0]
    assert exact_quantiles(df.where("v > 1e13"), "v", [0.5]).count() == 0


def test_quantiles_do_not_sort_all_rows(spark, monkeypatch):
    plans, store = [], quantiles.materialize

    def kept(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(quantiles, "materialize", kept)
    rows = spark.range(101).select(F.when(F.col("id") < 100, F.col("id") % 2).alias("part"), F.col("id").cast("double").alias("value"))
    got = {r.part: (r.n, r.q0) for r in exact_quantiles(rows, "value", [0.5], by=["part"]).collect()}
    assert got == {0: (50, 49.0), 1: (50, 50.0), None: (1, 100.0)}
    assert plans and not any("SortAggregate" in plan for plan in plans)
