"""Running totals kept current while sale rows arrive in load batches.

The source is a landing folder of Parquet files, one or more per load batch,
read with a declared schema. The aggregation state lives in the checkpoint
folder, so a stopped query resumes after the last committed micro-batch and
no batch is lost or counted twice. No watermark is set: rows that load long
after their sale still update their group, and the state holds one row per
group (a region, a month), which stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesengine.functions.money import as_double, mean_rounded, money_sum, ratio_rounded
from salesengine.schema import RAW_SCHEMA


def sales_stream(spark: SparkSession, landing_dir: str, schema: StructType = RAW_SCHEMA,
                 max_files_per_trigger: int = 200) -> DataFrame:
    """The landed sale rows as a stream, oldest files first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


STATE_PARTITIONS = 16


def _run_complete(aggregated: DataFrame, sink_dir: str, checkpoint_dir: str, name: str,
                  state_partitions: int = STATE_PARTITIONS) -> None:
    """Run the aggregation over everything landed so far and publish the full result.

    Each micro-batch replaces the published table with the complete current
    result, so replaying a batch after a restart writes the same table again.
    The state holds one row per group, so it is spread over a few partitions
    rather than the session's shuffle partitions; the number is fixed when the
    query first starts and kept in its checkpoint for later restarts.
    """
    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_dir)

    spark = aggregated.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = (aggregated.writeStream.outputMode("complete")
                 .queryName(name)
                 .option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(publish)
                 .trigger(availableNow=True)
                 .start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {name} failed: {error}")


def update_group_totals(stream: DataFrame, by: Sequence[str], sink_dir: str,
                        checkpoint_dir: str, name: str = "group_totals") -> None:
    """Fold newly landed rows into running sales, units and exact revenue per group."""
    totals = stream.groupBy(*by).agg(
        F.count("sale_id").alias("total_transactions"),
        F.sum("units_sold").alias("total_units"),
        money_sum("revenue").alias("revenue_sum"),
        F.count("revenue").alias("priced_rows"),
    )
    _run_complete(totals, sink_dir, checkpoint_dir, name)


def region_totals(totals: DataFrame, by: str = "region") -> DataFrame:
    """The per-group sales result from published running totals."""
    grand_total = F.sum("revenue_sum").over(Window.partitionBy())
    return (totals.select(
        by, "total_transactions", "total_units",
        as_double("revenue_sum").alias("total_revenue"),
        mean_rounded("revenue_sum", "priced_rows", 2).alias("avg_revenue_per_sale"),
        ratio_rounded("revenue_sum", grand_total, 100, 2).alias("revenue_share_pct"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first(by)))


def monthly_revenue(totals: DataFrame) -> DataFrame:
    """Revenue and sales per sale month from published running totals."""
    return (totals.select("year", "month", as_double("revenue_sum").alias("monthly_revenue"),
                          F.col("total_transactions").alias("transactions"))
            .orderBy("year", "month"))


def stream_region_totals(spark: SparkSession, landing_dir: str, sink_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int = 200) -> DataFrame:
    """Process everything landed so far, then return the current per-region totals."""
    stream = sales_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    update_group_totals(stream, ["region"], sink_dir, checkpoint_dir, "region_totals")
    return region_totals(spark.read.parquet(sink_dir), "region")


def stream_monthly_revenue(spark: SparkSession, landing_dir: str, sink_dir: str,
                           checkpoint_dir: str, max_files_per_trigger: int = 200) -> DataFrame:
    """Process everything landed so far, then return revenue per sale month."""
    stream = sales_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    update_group_totals(stream, ["year", "month"], sink_dir, checkpoint_dir, "monthly_revenue")
    return monthly_revenue(spark.read.parquet(sink_dir))
