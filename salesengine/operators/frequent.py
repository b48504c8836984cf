"""Values that recur often in any column, counted exactly without counting rare ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesengine.session import materialize


def frequent_values(rows: DataFrame, columns: Sequence[str], share: float = 0.001, buckets: int = 1 << 16) -> DataFrame:
    """Values that at least ``share`` of all rows hold, per column: ``column_name``, ``value``, ``rows``, ``pct``.

    Most values of a key column occur once, and counting each would move the whole column. So
    values are counted by hash bucket first, which takes at most ``buckets`` counts per
    column. A value cannot be frequent unless its bucket is, and of those there are at most
    1 / ``share`` per column. Only their values are then counted exactly.

    Values are compared as text, exactly as stored; empty text is a value and null is not,
    though its rows count among all rows. An empty table has no frequent values.
    """
    total = rows.count()
    needed = F.col("rows") >= F.lit(share) * total
    cells = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                           for c in columns]))).where("value IS NOT NULL")
    cells = cells.withColumn("bucket", F.pmod(F.xxhash64("value"), F.lit(buckets)).cast("int"))
    full = materialize(cells.groupBy("column_name", "bucket").agg(F.count("*").alias("rows")).where(needed)
                            .select("column_name", "bucket"), "full_buckets")
    return (cells.join(F.broadcast(full), ["column_name", "bucket"], "left_semi")
                 .groupBy("column_name", "value").agg(F.count("*").alias("rows")).where(needed)
                 .withColumn("pct", F.col("rows") * 100 / F.lit(total)))
