"""The text export: reading it with its declared schema and typing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesengine.schema import BUSINESS_COLUMNS, FEED_SCHEMA
from salesengine.sources.io import CSV_OPTIONS, csv_scan

# Holds the text of a record that does not have the declared fields, else null.
MALFORMED = "malformed_record"


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed export files with the declared all-text schema (Parquet or CSV)."""
    if fmt == "csv":
        return csv_scan(spark, path, FEED_SCHEMA)
    return spark.read.schema(FEED_SCHEMA).format(fmt).load(path)


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The business columns of headed CSV files as text, and ``MALFORMED``.

    Records with too few or too many fields are kept with what could be read of them. Empty
    fields are null. Fields may hold line breaks, so each file is read by one task.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*BUSINESS_COLUMNS, MALFORMED]])
    return (spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", MALFORMED)
            .schema(schema).csv(path))
