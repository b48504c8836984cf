"""Size of the batches in which texts reach Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def limit_batches() -> None:
    """Give Python a few megabytes of text at a time, unless the session sets its own limits.

    Spark's default of 10,000 rows suits numbers; as many whole documents take hundreds
    of megabytes in every worker.
    """
    conf = SparkSession.active().conf
    for key, value in _LIMITS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
