"""Joins of fact rows to per-key lookup tables.

A lookup built from the data (a median per drug, a tier per rep name) has one
row per key, but the number and length of its keys are not fixed in advance. So no
join here forces a broadcast of one: beyond Spark's size limit both sides are
shuffled, and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner", broadcast: bool = False) -> DataFrame:
    """Join on keys where a null key matches a null key.

    With no keys the right side must be a single row; it is broadcast, which is
    safe because its size is one row.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(F.broadcast(right))
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def lookup_join(facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Null-safe join of fact rows to a lookup with one row per key.

    Spark sends the lookup to every task only while its size in bytes is within
    ``spark.sql.autoBroadcastJoinThreshold``, by statistics or as measured at run time.
    """
    return null_safe_join(facts, lookup, keys, how)
