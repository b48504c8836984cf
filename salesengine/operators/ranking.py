"""Ranks within groups, also where one group holds most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesengine.operators.joins import null_safe_join
from salesengine.session import materialize


def ranked(df: DataFrame, by: Sequence[str], order: Column, name: str = "rank", ranges: int | None = None) -> DataFrame:
    """``df`` with each row's rank in its group; ties share a rank, with gaps after them.

    A window would sort a group in one task. Here rows are cut into ranges of group and order,
    each ranked by itself, and the rows in earlier ranges of the group are added. Equal
    values always share a range. There are as many ranges as shuffle partitions by default.
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = materialize(df.repartitionByRange(n, *by, order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (parts.groupBy(*by, "_range").agg(F.count("*").alias("_rows"))
                   .select(*by, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    inside = F.rank().over(Window.partitionBy(*by, "_range").orderBy(order))
    return (null_safe_join(parts.withColumn("_inside", inside), before, [*by, "_range"])
            .withColumn(name, F.col("_inside") + F.col("_before")).drop("_range", "_inside", "_before"))
