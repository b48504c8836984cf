"""Copies of rows: counted exactly, while rows that come once stay where they are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesengine.operators import cleaning, profiling
from salesengine.session import materialize
from tests.builders import sale, sales_frame


def moved_rows(plan) -> int:
    """Rows that the shuffles of a finished plan wrote."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return moved_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return moved_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    return own + sum(moved_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_only_copies_are_moved(spark):
    rows = [sale(f"S{i}") for i in range(500)]
    counted = profiling.count_copies(sales_frame(spark, [*rows, *rows[:3], rows[0]]))
    got = {r.sale_id: r[profiling.COPIES] for r in counted.collect()}
    assert got == {f"S{i}": {0: 3, 1: 2, 2: 2}.get(i, 1) for i in range(500)}
    assert moved_rows(counted._jdf.queryExecution().executedPlan()) <= 7


@pytest.mark.parametrize("sent", [profiling.SENT_HASHES, 2])
def test_copies_beyond_the_size_of_a_broadcast_lookup(spark, monkeypatch, sent):
    monkeypatch.setattr(profiling, "SENT_HASHES", sent)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [sale(f"S{i}") for i in range(500)]
        counted = profiling.count_copies(sales_frame(spark, [*rows, *rows[:3], rows[0]]))
        got = {r.sale_id: r[profiling.COPIES] for r in counted.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == {f"S{i}": {0: 3, 1: 2, 2: 2}.get(i, 1) for i in range(500)}
    assert (moved_rows(counted._jdf.queryExecution().executedPlan()) <= 7) == (sent > 2)


def test_different_rows_with_one_hash_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(profiling.F, "xxhash64", lambda *columns: F.lit(1).cast("long"))
    rows = [sale("S1"), sale("S1"), sale("S1", region=None), sale("S1", region=None), sale(None), sale("S2", units_sold=None)]
    found = profiling.profile_duplicates(sales_frame(spark, rows)).first()
    assert tuple(found) == (6, 4, 2, 1)
    counted = profiling.count_copies(sales_frame(spark, rows))
    assert tuple(profiling.duplicates_of_counted(counted).first()) == (6, 4, 2, 1)


def test_cleaning_stores_whole_rows_once(spark, monkeypatch):
    stored = []

    def kept(df, name):
        stored.append(df.columns)
        return materialize(df, name)

    monkeypatch.setattr(cleaning, "materialize", kept)
    rows = [sale(f"S{i}", units_sold=float(i)) for i in range(9)] + [sale("S9", units_sold=None), sale("S10", units_sold=90.4)]
    clean = cleaning.clean_sales(sales_frame(spark, [*rows, rows[0]]))
    got = {r.sale_id: (r.units_sold, r.revenue) for r in clean.collect()}
    # Quartiles 2.5 and 6.5 of the rounded units
    assert got == {f"S{i}": (float(i), 2.0 * i) for i in range(9)} | {"S9": (4.0, 8.0), "S10": (12.5, 25.0)}
    assert [len(columns) > 1 for columns in stored] == [True, False]
