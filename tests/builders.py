"""Small sale tables built inside the tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesengine.schema import FACT_SCHEMA


def sale(sale_id="S1", date=dt.date(2021, 1, 15), drug_name="A", drug_class="X", region="North",
         channel="Hospital", rep_name="Rep 1", manager="Boss", units_sold=10.0, unit_price=2.0,
         revenue=None, target_revenue=None, year=None, month=None, quarter=None):
    year = date.year if year is None else year
    month = date.month if month is None else month
    quarter = f"Q{(date.month - 1) // 3 + 1}" if quarter is None else quarter
    if revenue is None and units_sold is not None and unit_price is not None:
        revenue = round(units_sold * unit_price, 2)
    target_revenue = revenue if target_revenue is None else target_revenue
    return (sale_id, date, year, month, quarter, drug_name, drug_class, region, channel, rep_name,
            manager, units_sold, unit_price, revenue, target_revenue)


def sales_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, FACT_SCHEMA)
