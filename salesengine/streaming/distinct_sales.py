"""Loads the stream of sale rows without its repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesengine.schema import BUSINESS_COLUMNS
from salesengine.streaming.totals import sales_stream


def load_distinct_sales(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int = 200) -> DataFrame:
    """Append the landed sales that are new in any business column to a table, and return the table.

    What was seen is kept as state in the checkpoint, so a repeat is dropped however late
    it comes, without reading the table. Nulls compare equal. Each micro-batch is committed
    together with its files: a run that stops goes on after the last one, and no row is
    lost or stored twice. The state holds a key for every distinct sale, so it is kept on
    the executors' disks rather than in memory.
    """
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        stream = sales_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
        query = (stream.select(*BUSINESS_COLUMNS).dropDuplicates().writeStream.format("parquet").outputMode("append")
                       .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
                       .trigger(availableNow=True).start())
    finally:
        spark.conf.unset(provider) if before is None else spark.conf.set(provider, before)
    query.awaitTermination()
    return spark.read.parquet(table_dir)
