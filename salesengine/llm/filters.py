"""Key filters of a fixed size, for telling a scan which rows a later join can need.

A filter is a bit per hash bucket. Its size is set by ``bits`` alone, so it can
be sent to every task however large the table behind it is. A key that was put
in is always found; other keys are found by chance, the more often the fuller
the filter. Users of a filter therefore check its hits exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits in one row of Spark's bitmap aggregate.
_ROW_BITS = 32768


def filter_parts(keys: DataFrame, hash_col: str, bits: int) -> DataFrame:
    """The filter of all values of a BIGINT hash column: ``part`` and ``bitmap``, 4 KB a row.

    ``bits`` is a multiple of 32,768 and ``bits / 32768`` the largest number of rows.
    Nulls are left out.
    """
    if bits % _ROW_BITS:
        raise ValueError(f"bits must be a multiple of {_ROW_BITS}")
    slot = F.pmod(F.col(hash_col), F.lit(bits))
    return (keys.where(F.col(hash_col).isNotNull())
                .select((slot / _ROW_BITS).cast("int").alias("part"), (slot % _ROW_BITS).alias("slot"))
                .groupBy("part").agg(F.bitmap_construct_agg("slot").alias("bitmap")))


def build_filter(keys: DataFrame, hash_col: str, bits: int) -> bytes:
    """The same filter as one piece, for use in Python."""
    out = bytearray(bits // 8)
    for row in filter_parts(keys, hash_col, bits).toLocalIterator():
        start = row["part"] * _ROW_BITS // 8
        out[start:start + len(row["bitmap"])] = row["bitmap"]
    return bytes(out)


def mark_hits(rows: DataFrame, hashed: Column, parts: DataFrame, bits: int, hit_col: str) -> DataFrame:
    """``rows`` with a column that says whether their BIGINT hash may be in the filter.

    Each row meets its part of the filter in a broadcast join, which the filter's
    fixed size makes safe. Only built-in expressions are used.
    """
    # A column of its own, so that a costly hash is not computed again on each use.
    rows, slot = rows.withColumn("__slot", F.pmod(hashed, F.lit(bits))), F.col("__slot")
    place = (slot % _ROW_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("__bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    mask = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), place % 8 + 1)
    parts = F.broadcast(parts.select(F.col("part").alias("__part"), F.col("bitmap").alias("__bitmap")))
    joined = rows.join(parts, (slot / _ROW_BITS).cast("int") == F.col("__part"), "left")
    return joined.withColumn(hit_col, F.coalesce(byte.bitwiseAND(mask) != 0, F.lit(False))).drop("__slot", "__part", "__bitmap")
