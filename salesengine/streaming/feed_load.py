"""Streaming load of the text export into the typed raw table.

Landed export files are read with the declared text schema. Each micro-batch
is typed; rows whose date is not an ISO day go to the reject table. Both
writes replace the partition named after the micro-batch id, so a batch
replayed after a stop rewrites its own rows instead of adding them again, and
the checkpoint makes the query resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.operators.cleaning import split_feed
from salesengine.schema import BUSINESS_COLUMNS, FEED_SCHEMA

EPOCH = "load_epoch"


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 200) -> DataFrame:
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def _replace_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    (df.withColumn(EPOCH, F.lit(epoch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(EPOCH).parquet(path))


def load_feed_stream(spark: SparkSession, landing_dir: str, table_dir: str, reject_dir: str,
                     checkpoint_dir: str, max_files_per_trigger: int = 200) -> None:
    """Append everything landed so far to the typed raw table and the reject table."""
    def load(batch: DataFrame, epoch_id: int) -> None:
        accepted, rejected = split_feed(batch)
        _replace_epoch(accepted, table_dir, epoch_id)
        _replace_epoch(rejected, reject_dir, epoch_id)

    query = (feed_stream(spark, landing_dir, max_files_per_trigger).writeStream
             .queryName("feed_to_raw")
             .option("checkpointLocation", checkpoint_dir)
             .foreachBatch(load)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming load failed: {error}")


def raw_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed raw table written by the streaming load."""
    return spark.read.parquet(table_dir).select(*BUSINESS_COLUMNS)
