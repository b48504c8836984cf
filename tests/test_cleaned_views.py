"""Views over clean sales: the cleaning beneath them leaves sales that come once where they are."""

from __future__ import annotations

import pytest

from salesengine.operators import cleaning
from salesengine.plans import jobs
from salesengine.session import materialize
from tests.builders import sale, sales_frame

VIEWS = [
    "dashboard_cube",
    "demand_baseline",
    "growth_drivers",
    "market_share_trend",
    "revenue_forecast",
    "territory_headcount",
    "validate_breakdown",
    "validate_clean",
]


@pytest.mark.parametrize("view", VIEWS)
def test_sales_are_not_sorted_to_find_copies(spark, monkeypatch, tmp_path, view):
    rows = [sale(f"S{i}", year=2020 + i % 2) for i in range(40)]
    sales_frame(spark, [*rows, *rows[:3]]).write.parquet(f"{tmp_path}/rx_txn.parquet")
    spark.createDataFrame([("R1", "Rep 1", "North")], "rep_id string, rep_name string, region string").write.parquet(
        f"{tmp_path}/rep_roster.parquet")
    spark.createDataFrame([("North", "Boss")], "region string, manager string").write.parquet(
        f"{tmp_path}/territories.parquet")
    plans = []

    def kept(df, name):
        if name == "distinct_sales":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(cleaning, "materialize", kept)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert getattr(jobs, view)(spark, str(tmp_path)).count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]
