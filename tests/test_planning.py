"""Planning views and the merge of an export against pandas and their own sums."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesengine.operators import planning
from salesengine.plans import jobs
from tests.builders import sale, sales_frame
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def clean(spark):
    return jobs.clean_sales(spark, data_dir("sf0.001"))


def test_forecast_is_the_line_through_all_years(clean):
    rows = clean.toPandas()
    years = np.arange(rows.year.min(), rows.year.max() + 1)
    want = rows.pivot_table("revenue", ["region", "drug_name"], "year", "sum", fill_value=0).reindex(
        columns=years, fill_value=0)
    got = planning.revenue_forecast(clean).toPandas().set_index(["region", "drug_name"])
    assert len(got) == len(want)
    for key, sums in want.iterrows():
        slope, base = np.polyfit(years - years[0], sums.values, 1)
        row = got.loc[key]
        assert np.allclose([row.yearly_trend, row.projected_revenue, row.last_revenue],
                           [slope, base + slope * len(years), sums.values[-1]], atol=1e-3)


def test_forecast_of_one_year(spark):
    row = planning.revenue_forecast(sales_frame(spark, [sale("1", revenue=5.0), sale("2", revenue=2.0)])).first()
    assert (row.yearly_trend, row.projected_revenue, row.last_revenue) == (0.0, 7.0, 7.0)


def test_growth_effects_add_up(clean):
    rows = clean.toPandas()
    got = planning.growth_drivers(clean).toPandas()
    assert np.allclose(got.volume_effect + got.price_effect, got.revenue_change)
    sums = rows.groupby(["drug_name", "year"]).revenue.sum()
    for r in got.itertuples():
        assert np.isclose(r.revenue, sums.get((r.drug_name, r.year), 0))
        assert np.isclose(r.prev_revenue, sums.get((r.drug_name, r.year - 1), 0))
    assert set(got.year) == set(range(rows.year.min() + 1, rows.year.max() + 1))


def test_shares_add_up_and_look_back_one_year(clean):
    got = planning.market_share_trend(clean).toPandas()
    assert np.allclose(got.groupby(["region", "drug_class", "year", "month"]).share_pct.sum(), 100)
    keys = ["region", "drug_class", "drug_name", "year", "month"]
    share = got.set_index(keys).share_pct.to_dict()
    for r in got.itertuples():
        want = share.get((r.region, r.drug_class, r.drug_name, r.year - 1, r.month))
        assert np.isnan(r.share_year_ago_pct) if want is None else r.share_year_ago_pct == want


def test_headcount_follows_revenue_by_largest_remainders(spark):
    rows = [sale("1", region="A", revenue=50.0), sale("2", region="B", revenue=25.0), sale("3", region="C", revenue=25.0)]
    roster = spark.createDataFrame([(i, "B") for i in range(5)], "rep_id int, region string")
    regions = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "region string")
    got = {r.region: (r.reps, r.suggested_reps, r.change, r.revenue_per_rep)
           for r in planning.territory_headcount(sales_frame(spark, rows), roster, regions).collect()}
    assert got == {"A": (0, 3, 3, None), "B": (5, 1, -4, 5.0), "C": (0, 1, 1, None), "D": (0, 0, 0, None)}
    none = planning.territory_headcount(sales_frame(spark, rows).limit(0), roster, regions)
    assert {r.region: r.suggested_reps for r in none.collect()} == {"A": 0, "B": 5, "C": 0, "D": 0}


def test_cube_has_every_subtotal(clean):
    rows = clean.toPandas()
    got = planning.dashboard_cube(clean).toPandas()
    top = got[got.year.isna() & got.region.isna() & got.drug_class.isna()]
    assert top.transactions.tolist() == [len(rows)] and top.active_reps.tolist() == [rows.rep_name.nunique()]
    by_region = got[got.year.isna() & got.region.notna() & got.drug_class.isna()].set_index("region")
    assert by_region.active_reps.to_dict() == rows.groupby("region").rep_name.nunique().to_dict()
    assert np.allclose(by_region.revenue.sum(), rows.revenue.sum())


def test_tiers_count_each_rep_once(spark):
    folder = data_dir("sf0.001")
    got = jobs.target_by_tier_check(spark, folder).toPandas()
    assert got.reps.sum() == jobs.rep_performance(spark, folder).count()
    assert (got.met_pct == got.reps_met * 100 / got.reps).all()


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_export_rows_replace_stored_ones(spark, table_set):
    folder = data_dir(table_set)
    got = jobs.merge_feed_into_store(spark, folder)
    accepted = jobs.load_feed_to_raw_table(spark, folder)
    stored = jobs.sales(spark, folder)
    ids = stored.select("sale_id").union(accepted.select("sale_id")).distinct()
    assert got.count() == ids.count() == got.select("sale_id").distinct().count()
    assert got.join(accepted, "sale_id", "left_semi").exceptAll(accepted.distinct()).count() == 0
    others = got.join(accepted, "sale_id", "left_anti")
    assert others.exceptAll(stored.select(*got.columns).distinct()).count() == 0
