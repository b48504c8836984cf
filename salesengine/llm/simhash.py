"""Near-duplicate texts by SimHash fingerprints a few bits apart.

Pairs are found by meeting in the middle: every fingerprint emits all variants within
half the radius, and two fingerprints within the radius have a variant in common.
An odd radius has no half; so variants leave out one block of bits in turn, which
takes the odd bit out of some variant of every pair. Equal variants meet in a
shuffle, and each distinct pair is checked bit by bit.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.batches import limit_batches
from salesengine.llm.components import connected_components
from salesengine.session import materialize
from salesengine.sources.tables import read_table

HASH_SEED = 42
# Shingles whose bits are counted at a time, to keep memory constant for long texts.
_CHUNK = 65_536


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 bits, each set if it is set in more than half of the hashed word shingles.

    Words are separated by ASCII white space and compared with A-Z in lower case. A
    text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    total = len(words) - shingle_words + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _CHUNK):
        n = min(_CHUNK, total - start)
        shifted = [words[start + i:start + i + n] for i in range(shingle_words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
                             dtype=">u8", count=n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text as a BIGINT; null counts as empty."""
    limit_batches()

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64())

    return hashed(text.cast("binary"))


def variants(max_distance: int) -> tuple[Column, Column]:
    """What turns ``bits`` into all keys under which it can meet another fingerprint.

    The first result lists (``block``, ``flip``): the number of the block to leave out and
    the bits to change in the others; the second is the key for one such ``change``. With
    as many blocks as bits may differ, a pair that differs has a block that holds one of
    its bits at least. One bit fewer remains, and each side changes up to half of those,
    rounded up. Keys are compared together with their block.
    """
    blocks = max(2, max_distance)
    width = -(-64 // blocks)
    changes, key = [], F.lit(None).cast("long")
    for block in range(blocks):
        low, high = block * width, min(64, (block + 1) * width)
        below = F.col("bits").bitwiseAND(F.lit((1 << low) - 1))
        above = F.shiftleft(F.shiftrightunsigned("bits", high), low) if high < 64 else F.lit(0)
        key = F.when(F.col("change.block") == block, below.bitwiseOR(above)).otherwise(key)
        changes += [f"struct({block}Y AS block, {sum(1 << i for i in chosen)}L AS flip)"
                    for size in range(max_distance // 2 + 1)
                    for chosen in combinations(range(64 - high + low), size)]
    return F.expr(f"array({', '.join(changes)})"), key.bitwiseXOR(F.col("change.flip"))


def near_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct values of ``bits`` within the distance."""
    changes, key = variants(max_distance)
    spread = (fingerprints.select("bits").distinct().select("bits", F.explode(changes).alias("change"))
                          .select("bits", "change.block", key.alias("key")))
    # Spark doesn't count what explode adds, and would take the variants for small enough to broadcast.
    a, b = spread.alias("a").hint("merge"), spread.alias("b")
    near = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_distance
    return (a.join(b, (F.col("a.block") == F.col("b.block")) & (F.col("a.key") == F.col("b.key"))
                   & (F.col("a.bits") < F.col("b.bits")) & near)
             .select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``bits`` (its fingerprint) and ``component_id``.

    Documents whose fingerprints differ in ``max_distance`` bits or fewer are linked;
    ``component_id`` is the smallest id that links reach, its own included. Copies
    share a fingerprint, so only distinct fingerprints are compared.

    Null and empty texts have fingerprint 0 and link to each other. Rows with a null
    id take part, and get the smallest id of their component if it has one. Repeated
    rows are returned each. An empty table gives an empty result.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"),
                                     simhash(F.col(text_col), shingle_words).alias("bits")), "fingerprints")
    components = connected_components(near_links(prints, max_distance))
    first = prints.groupBy("bits").agg(F.min("id").alias("first"))
    lowest = (first.join(components, F.col("bits") == F.col("node"), "left")
                   .select("bits", "first", F.coalesce("component", "bits").alias("component")))
    ids = lowest.groupBy("component").agg(F.min("first").alias("component_id"))
    by_bits = lowest.join(ids, "component").select("bits", "component_id")
    return prints.join(by_bits, "bits").select(F.col("id").alias(id_col), "bits", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of near duplicates of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
