"""Tables that are replaced in one step.

Each version of a table is written to a folder of its own, ``<path>/version=<n>``. An empty
file ``<path>/_published/<n>`` then makes it the current one. Readers take the highest
published number, so they see the earlier version until the very end, and a write that
fails half-way changes nothing for them. Its folder is written anew by the next attempt.

One writer at a time: of two that publish the same version, the second fails. Earlier
versions stay for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesengine.sources.io import require, table_scan


def _published(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_published")
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def latest(spark: SparkSession, path: str) -> int:
    """The number of the current version; 0 if nothing was published."""
    folder, system = _published(spark, path)
    found = system.listStatus(folder) if system.exists(folder) else []
    return max((int(f.getPath().getName()) for f in found), default=0)


def commit(spark: SparkSession, path: str, number: int) -> None:
    """Make a version the current one."""
    folder, system = _published(spark, path)
    if not system.createNewFile(spark._jvm.org.apache.hadoop.fs.Path(folder, str(number))):
        raise FileExistsError(f"version {number} of {path} was published by another writer")


def current(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the current version."""
    number = latest(spark, path)
    if not number:
        raise FileNotFoundError(f"no published table at {path}")
    return table_scan(spark, f"{path.rstrip('/')}/version={number}")


def publish(df: DataFrame, path: str, required: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` in one step, and return it read back.

    ``df`` may read the version it replaces. A null in a ``required`` column fails the
    write and leaves the earlier version as it was.
    """
    spark = df.sparkSession
    number = latest(spark, path) + 1
    require(df, required).write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={number}")
    commit(spark, path, number)
    return current(spark, path)
