"""The layout over several dimensions, ranks of hot groups, simulated sales and expected demand."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesengine.operators import demand, ranking
from salesengine.plans import jobs
from salesengine.sources import layout
from salesengine.sources.tables import read_table
from tests.builders import sale, sales_frame
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def laid_out(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("layout") / "table"
    layout.layout_by_dimensions(read_table(spark, data_dir("sf0.01"), "rx_txn"), str(path))
    return path


def test_layout_keeps_every_row(spark, laid_out):
    before, after = read_table(spark, data_dir("sf0.01"), "rx_txn"), spark.read.parquet(str(laid_out))
    assert after.schema == before.schema and after.count() == before.count()
    assert before.exceptAll(after).isEmpty()


@pytest.mark.parametrize("name", ["region", "drug_name", "rep_name"])
def test_a_filter_on_one_dimension_skips_most_files(spark, laid_out, name):
    files = [pq.read_metadata(f) for f in Path(laid_out).glob("*.parquet")]
    place = files[0].schema.names.index(name)
    ranges = [(s.min, s.max) for f in files if f.num_rows for s in [f.row_group(0).column(place).statistics]]
    assert len(ranges) > 30
    for (value,) in spark.read.parquet(str(laid_out)).select(name).distinct().collect():
        assert sum(low <= value <= high for low, high in ranges) < len(ranges) / 2


def test_layout_splits_a_value_that_most_rows_have(spark, tmp_path):
    rows = sales_frame(spark, [sale(str(i), region="North" if i % 10 else None) for i in range(1000)])
    layout.layout_by_dimensions(rows, str(tmp_path / "t"), rows_per_file=100)
    sizes = [pq.read_metadata(f).num_rows for f in (tmp_path / "t").glob("*.parquet")]
    assert sum(sizes) == 1000 and max(sizes) < 250
    layout.layout_by_dimensions(rows.limit(0), str(tmp_path / "none"))
    assert spark.read.parquet(str(tmp_path / "none")).isEmpty()


def test_ranks_of_a_group_with_most_rows(spark):
    # Made up: nine tenths of the rows in one region, every value held by several rows.
    rows = spark.range(5000).select("id", F.when(F.col("id") % 10 > 0, "hot").when(F.col("id") % 20 > 0, "b").alias("region"),
                                    F.when(F.col("id") % 97 > 0, F.col("id") * 7919 % 1013).alias("revenue"))
    got = ranking.ranked(rows, ["region"], F.desc_nulls_last("revenue"), ranges=16).toPandas()
    want = got.fillna({"region": ""}).groupby("region").revenue.rank(method="min", ascending=False, na_option="bottom")
    assert len(got) == 5000 and (got["rank"] == want).all()


def test_simulated_sales(spark):
    folder = data_dir("sf0.001")
    got = jobs.simulate_sales(spark, folder).toPandas()
    roster, catalog = (read_table(spark, folder, t).toPandas() for t in ("rep_roster", "drug_catalog"))
    assert sorted(got.sale_id) == [f"TXN-{i:05d}" for i in range(1, 250 * len(roster) + 1)]
    assert not got.isna().any().any() and got.units_sold.min() >= 5
    assert set(zip(got.region, got.rep_name)) <= set(zip(roster.region, roster.rep_name))
    priced = got.merge(catalog, on=["drug_name", "drug_class"])
    assert len(priced) == len(got) and priced.unit_price.between(priced.price_min - 0.005, priced.price_max + 0.005).all()
    assert np.allclose(got.revenue, got.units_sold * got.unit_price, atol=0.0051)
    assert abs((got.channel == "Hospital").mean() - 0.4) < 0.05
    assert got.groupby("region").size().min() > 0.7 * len(got) / got.region.nunique()
    again = jobs.simulate_sales(spark, folder).toPandas()
    assert got.sort_values("sale_id").reset_index(drop=True).equals(again.sort_values("sale_id").reset_index(drop=True))


def test_expected_units_add_up(spark):
    got = jobs.demand_baseline(spark, data_dir("sf0.001")).toPandas()
    for keys in (["drug_class", "month"], ["region"], ["year"]):
        sums = got.groupby(keys)[["units", "expected_units"]].sum()
        assert np.allclose(sums.units, sums.expected_units, rtol=1e-4)
    assert np.allclose(got.ratio, got.units / got.expected_units)


def test_even_demand_has_ratio_one(spark):
    rows = [sale(str(i), region="AB"[i % 2], drug_class="XY"[i % 3 % 2], year=2020 + i % 5 % 2, units_sold=7.0) for i in range(60)]
    frame = sales_frame(spark, rows + [sale("none", units_sold=None), sale("zero", units_sold=0.0)])
    got = demand.demand_baseline(demand.fit_demand(frame)).toPandas()
    assert got.transactions.sum() == 60 and np.allclose(got.ratio, 1)
    assert demand.fit_demand(frame.limit(0)).isEmpty()
