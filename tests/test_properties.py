"""Properties that hold for any input: row counts, bounds, totals, partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesengine.operators import analytics, cleaning, profiling, reports
from salesengine.operators.quantiles import iqr_fences
from salesengine.schema import BUSINESS_COLUMNS
from salesengine.sources.tables import sales
from tests.comparison import diff
from tests.conftest import data_dir


def test_cleaning_keeps_one_row_per_distinct_row(spark):
    raw = sales(spark, data_dir("odd"))
    clean = cleaning.clean_sales(raw)
    assert clean.count() == raw.select(*BUSINESS_COLUMNS).distinct().count()


def test_capped_units_lie_within_fences(spark):
    raw = sales(spark, data_dir("odd"))
    clean = cleaning.clean_sales(raw)
    distinct = raw.select(*BUSINESS_COLUMNS).dropDuplicates()
    rounded = cleaning.recompute_revenue(cleaning.impute_medians(distinct))
    fence = iqr_fences(rounded, ["units_sold"]).first()
    bounds = clean.agg(F.min("units_sold"), F.max("units_sold")).first()
    assert bounds[0] >= fence.lower_fence and bounds[1] <= fence.upper_fence


def test_last_year_to_date_equals_year_total(spark):
    raw = sales(spark, data_dir("odd"))
    quarters = analytics.quarterly_summary(raw)
    last = {r.year: r.cumulative_revenue_ytd for r in quarters.collect()}
    years = {r.year: r.yearly_revenue for r in reports.yoy_from_quarters(quarters).collect()}
    assert last == years


def test_shares_add_up(spark):
    raw = sales(spark, data_dir("odd"))
    total = sum(r.revenue_share_pct for r in analytics.region_sales(raw).collect())
    assert abs(total - 100.0) < 0.01 * 8


def test_repartitioning_changes_nothing(spark):
    raw = sales(spark, data_dir("odd"))
    shuffled = raw.repartition(11).sortWithinPartitions(F.rand(7))
    for build in (analytics.region_sales, analytics.rep_performance, analytics.quarterly_summary,
                  profiling.profile_outliers, reports.class_share, cleaning.validate_clean):
        a, b = build(raw).toPandas(), build(shuffled).toPandas()
        assert diff(a, b) is None, build.__name__
