"""Access to the tables of a data folder.

Each table is one Parquet dataset ``<folder>/<table>.parquet``. Reads are lazy,
so Spark prunes the columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.functions.parsing import nan_to_null

TABLES = (
    "rx_txn", "rx_feed", "rep_roster", "drug_catalog", "territories",
    "season_factors", "year_factors", "rx_fills",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sale rows (``rx_txn``); a measure that is NaN counts as missing."""
    rows = read_table(spark, data_dir, "rx_txn")
    return rows.withColumns({name: nan_to_null(F.col(name)) for name, kind in rows.dtypes if kind == "double"})


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed text export (``rx_feed``)."""
    return read_table(spark, data_dir, "rx_feed")
