"""Finds documents that contain test items, by size-partitioned MinHash containment search.

A short item inside a long document has few shingles in common with it, measured
against the document's size, so signatures of one length would miss it. Documents
are therefore partitioned by their number of shingles, and signatures grow with the
partition's largest size: the hash range is cut into four bins per shingle, and each
bin keeps its smallest hash. An item's shingle that the document holds is then in the
document's signature with a chance of at least 0.88, whatever the document's size.
One common signature entry makes the document a candidate. Candidates are verified
by exact containment: the share of the item's distinct shingles that they hold.

Words stand between characters other than letters and digits. In scripts without spaces
each letter counts as a word. An item with fewer words than a shingle is one shingle of its
own length, which documents are searched for directly.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.batches import limit_batches
from salesengine.llm.filters import build_filter
from salesengine.llm.words import folded_words
from salesengine.session import materialize
from salesengine.sources.tables import read_table

# Sizes from 4^k to 4^(k+1) shingles form partition k.
_PARTITIONS = 16
# Items with fewer shingles are searched by every shingle of a document instead of its
# signature: so few common entries could all be missing from it.
_SIGNATURE_SHINGLES = 12
# Keeps the signature entries of different partitions apart in one filter.
_PARTITION_STEP = 0x9E3779B97F4A7C15


# Letters of Thai and Lao, Kana and Han in UTF-8.
_UNSPACED = re.compile(rb"(?:\xe0[\xb8-\xbb]|\xe3[\x81-\x83\x90-\xbf]|[\xe4-\xe9][\x80-\xbf]|\xef[\xa4-\xab]|\xf0[\xa0-\xbf][\x80-\xbf])"
                       rb"[\x80-\xbf]")


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, with A-Z in lower case."""
    return folded_words(_UNSPACED.sub(rb" \g<0> ", text) if _UNSPACED.search(text) else text)


def shingles(found: list[bytes], words: int) -> list[bytes]:
    """All runs of ``words`` words, repeats included; none if there are fewer."""
    return [*map(b" ".join, zip(*(found[i:] for i in range(words))))]


def hashed(items: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, items, repeat(0)), dtype=np.uint64, count=len(items))


def signature(hashes: np.ndarray, partition: int) -> np.ndarray:
    """The smallest hash of every bin, marked with the partition; ``hashes`` is sorted."""
    bin_bits = min(2 * partition + 4, 62)
    bins = hashes >> np.uint64(64 - bin_bits)
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = bins[1:] != bins[:-1]
    return hashes[first] + np.uint64((partition + 1) * _PARTITION_STEP % (1 << 64))


def _hits(key_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    # The filter's slot is the hash as a signed number, modulo a power of two.
    slot = keys & np.uint64(len(key_filter) * 8 - 1)
    return (key_filter[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8,
                    doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text",
                    filter_bits: int = 1 << 24) -> DataFrame:
    """Pairs of a document and an item whose shingles it holds to at least ``containment``.

    Returns the two ids, ``common`` and ``shingles`` (distinct shingles of the item in
    the document and in all) and ``containment``.

    The items' signatures and shingles go into filters of ``filter_bits`` bits (a power
    of two), which each task tests its documents against; only hits are shuffled.

    Null and empty texts hold nothing, and items without a word are never found. Texts that
    repeat an id count together, as do items that repeat one. Without documents or items the
    result is empty.
    """
    limit_batches()

    @F.arrow_udf("array<struct<shingle: binary, hash: bigint>>")
    def item_shingles(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("shingle", pa.binary()), ("hash", pa.int64())]))
        rows = []
        for t in texts:
            found = words_of(t.as_py() or b"")
            own = sorted(set(shingles(found, max(1, min(shingle_words, len(found))))))
            rows.append([{"shingle": s, "hash": h} for s, h in zip(own, hashed(own).view(np.int64).tolist())])
        return pa.array(rows, kind)

    @F.arrow_udf("array<bigint>")
    def item_signatures(hashes: pa.Array) -> pa.Array:
        rows = []
        for h in hashes:
            own = np.sort(np.array(h.as_py(), dtype=np.int64).view(np.uint64))
            parts = [signature(own, p) for p in range(_PARTITIONS)] if len(own) >= _SIGNATURE_SHINGLES else [own]
            rows.append(np.concatenate(parts).view(np.int64).tolist())
        return pa.array(rows, pa.list_(pa.int64()))

    grams = materialize(
        items.select(F.col(item_id).alias("item"), F.explode(item_shingles(F.col(text_col).cast("binary"))).alias("s"))
             .select("item", "s.shingle", "s.hash").distinct(), "item-shingles")
    sizes = grams.groupBy("item").agg(F.count("*").alias("shingles"), F.collect_list("hash").alias("hashes"))
    signed = sizes.select(F.explode(item_signatures("hashes")).alias("key"))
    # The lengths of items too short for a shingle, of which there are fewer than shingle_words.
    spaces = F.size(F.split(F.col("shingle").cast("string"), " "))
    short = [r[0] for r in grams.select(spaces).where(spaces < shingle_words).distinct().collect()]
    spark = docs.sparkSession
    filters = spark.sparkContext.broadcast((build_filter(signed, "key", filter_bits),
                                            build_filter(grams, "hash", filter_bits)))

    @F.arrow_udf("array<binary>")
    def possible(texts: pa.Array) -> pa.Array:
        signatures, every = (np.frombuffer(f, dtype=np.uint8) for f in filters.value)
        rows: list[list[bytes] | None] = []
        for t in texts:
            text = words_of(t.as_py() or b"")
            own, found = shingles(text, shingle_words), None
            if own:
                hashes = hashed(own)
                ordered = np.sort(hashes)
                # Repeats fall away in the signature; they only put a text in a larger partition.
                partition = min((len(own).bit_length() - 1) // 2, _PARTITIONS - 1)
                if _hits(signatures, signature(ordered, partition)).any() or _hits(signatures, ordered).any():
                    found = sorted({own[i] for i in np.flatnonzero(_hits(every, hashes))})
            for length in short:
                own = [*set(shingles(text, length))]
                found = (found or []) + [own[i] for i in np.flatnonzero(_hits(every, hashed(own)))]
            rows.append(found)
        return pa.array(rows, pa.list_(pa.binary()))

    # Else Spark would run it a second time, to leave out texts without a hit early.
    possible = possible.asNondeterministic()

    held = (docs.select(F.col(doc_id).alias("doc"), possible(F.col(text_col).cast("binary")).alias("own"))
                .select("doc", F.explode("own").alias("shingle")).distinct())
    common = (held.join(grams.select("item", "shingle"), "shingle")
                  .groupBy("doc", "item").agg(F.count("*").alias("common")))
    share = F.col("common") / F.col("shingles")
    return (common.join(sizes.select("item", "shingles"), "item").where(share >= containment)
                  .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "common", "shingles",
                          share.alias("containment")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the items it contains."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
