"""Edge cases of the cleaning and the analyses on tables built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesengine.operators import analytics, cleaning, reports
from tests.builders import sale, sales_frame


def test_cleaning_order_and_capping(spark):
    rows = [
        sale("1", units_sold=10.0, unit_price=2.0),
        sale("2", units_sold=11.0, unit_price=3.0),
        sale("2", units_sold=11.0, unit_price=3.0),
        sale("3", units_sold=None, unit_price=4.0, revenue=0.0),
        sale("4", drug_name="B", drug_class="Y", units_sold=12.0, unit_price=10.0),
        sale("5", drug_name="B", drug_class="Y", units_sold=15.0, unit_price=None, revenue=0.0),
        sale("6", drug_name="B", drug_class="Y", units_sold=7000.0, unit_price=30.0),
    ]
    clean = cleaning.clean_sales(sales_frame(spark, rows))
    got = {r.sale_id: (r.units_sold, r.unit_price, r.revenue)
           for r in clean.select("sale_id", "units_sold", "unit_price", "revenue").collect()}
    assert got == {
        "1": (10.0, 2.0, 20.0),
        "2": (11.0, 3.0, 33.0),
        "3": (10.0, 4.0, 40.0),      # median 10.5 rounds to the even 10
        "4": (12.0, 10.0, 120.0),
        "5": (15.0, 20.0, 300.0),
        "6": (20.25, 30.0, 607.5),   # capped at the upper fence, revenue not capped again
    }


def test_group_without_values_stays_null(spark):
    rows = [sale("1", drug_class="Z", units_sold=None), sale("2", drug_class="Z", units_sold=None),
            sale("3", drug_class="X", units_sold=4.0)]
    out = cleaning.impute_group_median(sales_frame(spark, rows), "units_sold", "drug_class")
    got = {r.sale_id: r.units_sold for r in out.collect()}
    assert got == {"1": None, "2": None, "3": 4.0}


def test_null_key_is_its_own_group(spark):
    rows = [sale("1", drug_class=None, units_sold=None), sale("2", drug_class=None, units_sold=8.0),
            sale("3", drug_class="X", units_sold=100.0)]
    out = cleaning.impute_group_median(sales_frame(spark, rows), "units_sold", "drug_class")
    assert {r.sale_id: r.units_sold for r in out.collect()}["1"] == 8.0


def test_dense_rank_keeps_ties(spark):
    revenues = [100.0, 100.0, 90.0, 80.0, 70.0]
    rows = [sale(str(i), drug_name=f"D{i}", units_sold=1.0, unit_price=r) for i, r in enumerate(revenues)]
    top = analytics.top_drugs_per_group(sales_frame(spark, rows), "region", 3).collect()
    assert [r["rank"] for r in top] == [1, 1, 2, 3]
    perf_rows = [sale(str(i), rep_name=f"R{i}", units_sold=1.0, unit_price=r) for i, r in enumerate(revenues)]
    perf = analytics.rep_performance(sales_frame(spark, perf_rows))
    ranks = sorted(r["rank"] for r in perf.collect())
    assert ranks == [1, 1, 3, 4, 5]


def test_month_gap_and_zero_base(spark):
    months = [(1, 100.0), (3, 150.0), (4, 0.0), (5, 50.0)]
    rows = [sale(str(m), date=dt.date(2021, m, 10), units_sold=1.0, unit_price=v) for m, v in months]
    growth = analytics.monthly_growth(sales_frame(spark, rows)).collect()
    assert [r.mom_growth_pct for r in growth] == [None, 50.0, -100.0, None]
    assert [r.prev_month_revenue for r in growth] == [None, 100.0, 150.0, 0.0]


def test_status_after_rounding_and_zero_target(spark):
    cases = [("a", 9996.0, 10000.0), ("b", 8496.0, 10000.0), ("c", 8494.0, 10000.0), ("d", 100.0, 0.0)]
    rows = [sale(n, rep_name=n, units_sold=1.0, unit_price=a, revenue=a, target_revenue=t)
            for n, a, t in cases]
    perf = {r.rep_name: (r.achievement_pct, r.performance_status)
            for r in analytics.rep_performance(sales_frame(spark, rows)).collect()}
    assert perf == {"a": (100.0, "Target Met"), "b": (85.0, "Near Target"),
                    "c": (84.9, "Below Target"), "d": (None, "Below Target")}


def test_year_to_date_restarts(spark):
    rows = [sale("1", date=dt.date(2020, 2, 1), units_sold=1.0, unit_price=10.0),
            sale("2", date=dt.date(2020, 5, 1), units_sold=1.0, unit_price=30.0),
            sale("3", date=dt.date(2021, 2, 1), units_sold=1.0, unit_price=5.0)]
    q = analytics.quarterly_summary(sales_frame(spark, rows)).collect()
    assert [r.cumulative_revenue_ytd for r in q] == [10.0, 40.0, 5.0]
    assert [r.pct_of_annual_revenue for r in q] == [25.0, 75.0, 100.0]


def test_leading_drug_uses_summed_revenue(spark):
    rows = [sale("1", region="R1", drug_name="A", units_sold=1.0, unit_price=10.0),
            sale("2", region="R2", drug_name="A", units_sold=1.0, unit_price=10.0),
            sale("3", region="R3", drug_name="B", units_sold=1.0, unit_price=50.0)]
    top = analytics.top_drugs_per_group(sales_frame(spark, rows), "region", 3)
    lead = reports.leading_drug(top).collect()
    assert [(r.drug_name, r.led_revenue, r.regions_led) for r in lead] == [("B", 50.0, 1)]


def test_half_away_rounding_of_shares(spark):
    # 1/8 of the total is 12.5%: exact ties round away from zero.
    rows = [sale("1", region="A", units_sold=1.0, unit_price=1.0),
            sale("2", region="B", units_sold=1.0, unit_price=7.0)]
    out = {r.region: r.revenue_share_pct for r in analytics.region_sales(sales_frame(spark, rows)).collect()}
    assert out == {"A": 12.5, "B": 87.5}
    rows = [sale(str(i), region="A" if i == 0 else "B", units_sold=1.0, unit_price=1.0) for i in range(3)]
    out = {r.region: r.revenue_share_pct for r in analytics.region_sales(sales_frame(spark, rows)).collect()}
    assert out == {"A": 33.33, "B": 66.67}


def test_class_share_half_even(spark):
    # Shares of 0.25% and 99.75% are exact ties at one place: half to even gives 0.2 and 99.8.
    rows = [sale("1", drug_class="A", units_sold=1.0, unit_price=1.0),
            sale("2", drug_class="B", units_sold=1.0, unit_price=399.0)]
    out = {r.drug_class: r.share_pct for r in reports.class_share(sales_frame(spark, rows)).collect()}
    assert out == {"A": 0.2, "B": 99.8}


def test_coercion_of_text_measures(spark):
    from salesengine.functions.parsing import parse_decimal, parse_iso_date
    df = spark.createDataFrame([("abc",), ("NaN",), (" 12 ",), ("1,200",), ("n/a",), ("",), (None,), ("7.0",)], "v string")
    got = [r[0] for r in df.select(parse_decimal("v")).collect()]
    assert got == [None, None, 12.0, None, None, None, None, 7.0]
    days = spark.createDataFrame([("2021-02-30",), ("31/12/2022",), (" 2022-03-01 ",), ("2023-13-01",)], "d string")
    assert [r[0] for r in days.select(parse_iso_date("d")).collect()] == [None, None, dt.date(2022, 3, 1), None]


def test_winsorize_keeps_nulls_and_bounds(spark):
    rows = [sale(str(i), units_sold=float(v)) for i, v in enumerate([1, 2, 4, 10, 1000])] + [sale("n", units_sold=None)]
    out = cleaning.winsorize_iqr(sales_frame(spark, rows), ["units_sold"])
    vals = sorted((r.units_sold for r in out.collect()), key=lambda x: (x is None, x))
    assert vals[-1] is None
    assert max(v for v in vals if v is not None) == 10.0 + 1.5 * 8.0
    assert out.where(F.col("units_sold").isNull()).count() == 1


def test_load_delay_uses_utc_days_in_any_session_zone(spark):
    from salesengine.operators import profiling
    rows = [sale("1", date=dt.date(2021, 1, 15))]
    df = sales_frame(spark, rows).withColumn(
        "loaded_at", F.to_timestamp(F.lit("2021-01-15T23:30:00Z")))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        bands = {r.band: r.rows for r in profiling.late_load_profile(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert bands["same_day"] == 1
