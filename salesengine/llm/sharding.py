"""Uniform random shuffle of a table into shards of exact sizes.

Rows are dealt from source blocks to shards. How many rows each block gives to
each shard is drawn first, from the multivariate hypergeometric distribution
that a uniform permutation of the whole table would follow. The rest is local:
every block orders its rows at random and cuts them at the drawn counts, the
rows move to their shards, and every shard orders what it received at random.
All row work is built-in expressions; only counts reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesengine.sources.tables import read_table


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken without replacement, are good; for counts of any size."""
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mean = drawn * (good / total)
    spread = (mean * (1 - good / total) * max(total - drawn, 1) / max(total - 1, 1)) ** 0.5
    # Beyond 12 standard deviations the probability is below double precision.
    first = max(low, int(mean - 12 * spread) - 12)
    last = min(high, int(mean + 12 * spread) + 12)
    k = np.arange(first, last, dtype=np.float64)
    ratio = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(ratio)])
    chance = np.cumsum(np.exp(logs - logs.max()))
    return first + int(np.searchsorted(chance, rng.random() * chance[-1], side="right"))


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(block_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in block_rows:
        sent, left, others = [], rows, sum(room)
        for s in range(shards):
            others -= room[s]
            n = hypergeometric(rng, room[s], others, left)
            sent.append(n)
            left -= n
        room = [r - n for r, n in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, key_col: str, seed: int = 17,
                        rows_per_block: int = 1_000_000) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in the shard).

    Shard sizes differ by one row at most. The order is random but depends only
    on the rows and ``seed``, so a task that runs again deals alike. Blocks and
    the buckets within a shard hold about ``rows_per_block`` rows and are hashed
    from the key and all other columns, so neither a large source, a group of equal
    texts nor a common key can crowd one. Only rows that are equal in every column
    stay in one block and one bucket; it does not matter which of them goes where.

    A null key is a key like others. Columns that hold maps cannot be hashed. Columns named ``shard`` or ``slot`` are
    replaced. An empty table gives an empty result.
    """
    rows = rows.drop("shard", "slot")
    own = list(rows.columns)

    def draw(purpose: int):
        return F.xxhash64(F.lit(seed), F.lit(purpose), F.col("__key"), F.col("__content"))

    # Rows that share a key are told apart by all their columns.
    keyed = rows.select(F.struct(*own).alias("__row"), F.col(key_col).alias("__key"), F.xxhash64(*own).alias("__content"))
    total = keyed.count()
    blocks = max(64, -(-total // rows_per_block))
    keyed = keyed.withColumn("__block", F.pmod(draw(1), F.lit(blocks)).cast("int"))

    counts = dict(keyed.groupBy("__block").count().collect())
    matrix = communication_matrix([counts.get(b, 0) for b in range(blocks)], shards, seed)
    cuts = rows.sparkSession.createDataFrame(
        [(b, [int(c) for c in np.cumsum(sent)]) for b, sent in enumerate(matrix)],
        "__block int, __cuts array<long>")
    in_block = Window.partitionBy("__block").orderBy(draw(2), "__key", "__content")
    dealt = (keyed.withColumn("__rank", F.row_number().over(in_block))
                  .join(F.broadcast(cuts), "__block")
                  .withColumn("shard", sum(
                      F.when(F.col("__rank") > F.col("__cuts")[s], 1).otherwise(0)
                      for s in range(shards - 1)) if shards > 1 else F.lit(0)))

    buckets = max(8, -(-total // (shards * rows_per_block)))
    dealt = dealt.select("__row", "__key", "__content", "shard",
                         F.pmod(draw(3), F.lit(buckets)).cast("int").alias("__bucket"))
    before = Window.partitionBy("shard").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "__bucket").count()
                   .select("shard", "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0))
                           .alias("__start")))
    in_bucket = Window.partitionBy("shard", "__bucket").orderBy(draw(4), "__key", "__content")
    placed = (dealt.withColumn("__rank", F.row_number().over(in_bucket))
                   .join(starts, ["shard", "__bucket"]))
    return placed.select("__row.*", "shard",
                         (F.col("__start") + F.col("__rank") - 1).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and place in it, with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shuffle_into_shards(docs, shards, "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
