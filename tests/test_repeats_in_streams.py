"""Frequent values against plain counts, and repeats of sales that come in later batches."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from salesengine.operators.frequent import frequent_values
from salesengine.schema import RAW_SCHEMA
from salesengine.streaming.distinct_sales import load_distinct_sales
from tests.builders import sale


def test_frequent_values_are_complete(spark):
    pick = random.Random(3)
    rows = [(f"key {i}", pick.choice(["", " a", "a", None, f"rare {i % 700}"])) for i in range(3000)]
    want = {("b", v, n) for v, n in Counter(v for _, v in rows).items() if v is not None and n >= 30}
    frame = spark.createDataFrame(rows, "a string, b string")
    # With few buckets, rare values share theirs with frequent ones.
    for buckets in (4, 1 << 16):
        got = frequent_values(frame, ["a", "b"], share=0.01, buckets=buckets).collect()
        assert {(r.column_name, r.value, r.rows) for r in got} == want and len(want) == 3
        assert all(r.pct == r.rows * 100 / 3000 for r in got)
    assert frequent_values(frame.limit(0), ["a", "b"]).count() == 0


def test_repeats_are_dropped_after_a_restart(spark, tmp_path):
    def land(batch: int, sales: list[tuple]) -> None:
        rows = [(*s, dt.datetime(2021, 1, 1 + batch), batch) for s in sales]
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")

    def load() -> list[tuple]:
        found = load_distinct_sales(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/state")
        return sorted((r.sale_id, r.units_sold) for r in found.collect())

    land(0, [sale("S1"), sale("S1"), sale("S2", region=None)])
    assert load() == [("S1", 10.0), ("S2", 10.0)]
    land(1, [sale("S2", region=None), sale("S1", units_sold=11.0), sale("S3")])
    assert load() == load() == [("S1", 10.0), ("S1", 11.0), ("S2", 10.0), ("S3", 10.0)]
