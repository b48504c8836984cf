"""The whole analysis in one run: clean the sales once, then publish every report from the clean rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.operators import analytics, reports
from salesengine.plans.pipelines import clean_store_table
from salesengine.sources import io


class Report(NamedTuple):
    """A report over sale rows, and the columns that tell its rows apart."""

    build: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]


REPORTS = {
    "region_sales": Report(analytics.region_sales, ("region",)),
    "top_drugs_per_region": Report(lambda rows: analytics.top_drugs_per_group(rows, "region", 3),
                                   ("region", "drug_name", "drug_class")),
    "monthly_growth": Report(analytics.monthly_growth, ("year", "month")),
    "rep_performance": Report(analytics.rep_performance, ("rep_name", "manager", "region")),
    "quarterly_summary": Report(analytics.quarterly_summary, ("year", "quarter")),
    "region_revenue_vs_mean": Report(reports.region_revenue_vs_mean, ("region",)),
    "monthly_trend": Report(reports.monthly_trend, ("year", "month")),
    "top_drugs_overall": Report(reports.top_drugs_overall, ("position",)),
    "class_share": Report(reports.class_share, ("drug_class",)),
    "rep_achievement": Report(reports.rep_achievement, ("rep_name", "region")),
    "yoy_growth": Report(reports.yoy_growth, ("year",)),
}


def cells(name: str, table: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """A report with one row per cell outside its key columns.

    Numbers are in ``number``, text and booleans in ``text``; the other one is null.
    """
    kinds = dict(table.dtypes)

    def cell(column: str) -> Column:
        is_text = kinds[column] in ("string", "boolean")
        return F.struct(F.lit(column).alias("measure"),
                        (F.lit(None) if is_text else F.col(column)).cast("double").alias("number"),
                        (F.col(column) if is_text else F.lit(None)).cast("string").alias("text"))

    own = [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"key{i}") for i, k in enumerate(keys, 1)]
    own += [F.lit("").alias(f"key{i}") for i in range(len(keys) + 1, 4)]
    return table.select(F.lit(name).alias("report"), *own,
                        F.inline(F.array(*[cell(c) for c in table.columns if c not in keys])))


def publish_sales_reports(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean the stored sales, write every report of ``REPORTS`` as a table, and return their cells.

    The clean table goes to ``<out_dir>/clean`` with its own profiles and checks, the reports
    to ``<out_dir>/<name>``; all replace earlier ones. Reports leave out rows without revenue.
    """
    out_dir = out_dir.rstrip("/")
    clean = clean_store_table(spark, raw, f"{out_dir}/clean").where("revenue IS NOT NULL")
    found = []
    for name, report in REPORTS.items():
        io.table_overwrite(report.build(clean).coalesce(1), f"{out_dir}/{name}")
        found.append(cells(name, io.table_scan(spark, f"{out_dir}/{name}"), report.keys))
    return reduce(DataFrame.unionByName, found)
