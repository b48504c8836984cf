"""Column lists and schemas of the sale tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 business columns of a sale row, in table order.
BUSINESS_COLUMNS = [
    "sale_id", "date", "year", "month", "quarter", "drug_name", "drug_class",
    "region", "channel", "rep_name", "manager", "units_sold", "unit_price",
    "revenue", "target_revenue",
]

# Load bookkeeping that the store adds to every row.
LOAD_COLUMNS = ["loaded_at", "batch_id"]

DIMENSION_COLUMNS = ["drug_name", "drug_class", "region", "channel", "rep_name", "manager"]
MEASURE_COLUMNS = ["units_sold", "unit_price", "revenue", "target_revenue"]

FACT_SCHEMA = T.StructType([
    T.StructField("sale_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("drug_name", T.StringType()),
    T.StructField("drug_class", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("rep_name", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("units_sold", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("target_revenue", T.DoubleType()),
])

RAW_SCHEMA = T.StructType(FACT_SCHEMA.fields + [
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

# The text export: every business column as text, then the landing file and batch.
FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("batch_id", T.LongType())]
)
