"""Removes repeated passages: every byte of a long string that also starts earlier.

All strings of ``length`` bytes count, at every position, but moving each one through
a shuffle would multiply the corpus. Neighbouring strings are therefore compared as
one unit, and only where units disagree are smaller ones compared:

1. Every string is assigned to its anchor, the piece inside it with the smallest hash.
   Neighbouring strings mostly share theirs; such a run is the first unit.
2. Runs that differ in part are cut into blocks of a few strings, counted from the anchor.
3. Blocks that differ in part are cut into single strings.

The strings of a unit have some bytes in common, its core, and equal strings lie in units
with equal cores. So a unit whose core occurs once repeats nothing, and of equal units
only the first can hold a string that is not a repeat.

Units and strings count as equal if two hashes are: one of 64 bits, and one modulo a prime. Cores
are compared by the first alone, as a false match there costs only a needless comparison.

Filters of a fixed size tell the tasks which units to compare and to cut. A corpus with too
many repeats would fill them, and a full filter lets every unit through. Its units are
joined with the repeated cores instead, and its texts with the units to cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.batches import limit_batches
from salesengine.llm.filters import build_filter
from salesengine.session import materialize
from salesengine.sources.tables import read_table

# Bytes of a text that are hashed at a time. The position within them takes _PLACE_BITS.
_PLACE_BITS = 20
_STRETCH = 1 << _PLACE_BITS
# An odd multiplier and its inverse modulo 2^64: hashes of substrings are differences of
# prefix sums, shifted back to position 0.
_BASE = 0xD6E8FEB86659FD93
_BACK = pow(_BASE, -1, 1 << 64)
# Modulus and base of the second hash. Products of two such numbers fit 64 bits.
_PRIME = (1 << 31) - 1
_PRIME_BASE = 48_271
# Strings in a block.
_BLOCK = 8


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        factors = np.full(_STRETCH + 1, base, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return powers(_BASE), powers(_BACK)


@lru_cache(maxsize=1)
def _prime_powers() -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        found = np.ones(1, dtype=np.uint64)
        while len(found) <= _STRETCH:
            found = np.concatenate([found, found * np.uint64(pow(base, len(found), _PRIME)) % np.uint64(_PRIME)])
        return found

    return powers(_PRIME_BASE), powers(pow(_PRIME_BASE, -1, _PRIME))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


class Hasher:
    """Hashes of any substrings of up to a million bytes."""

    def __init__(self, data: np.ndarray):
        self.data = data
        up, self.back = _powers()
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    @cached_property
    def prime_sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _prime_powers()[0][:len(self.data)], out=sums[1:])
        return sums

    def second(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """The second hash of the ``size`` bytes from each start."""
        prime = np.uint64(_PRIME)
        return (self.prime_sums[start + size] - self.prime_sums[start]) % prime * _prime_powers()[1][start] % prime

    def every(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each position that has as many."""
        sums = self.sums[size:] - self.sums[:-size]
        return _mixed(sums * self.back[:len(sums)] + np.uint64(size))

    def at(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hash of the ``size`` bytes from each start."""
        return _mixed((self.sums[start + size] - self.sums[start]) * self.back[start]
                      + np.asarray(size).astype(np.uint64))


class Comparison(NamedTuple):
    """What comparing units gave: places with an earlier equal, and which units to cut further."""

    repeats: DataFrame
    # The compared rows that can hold a unit to cut.
    rows: DataFrame
    # Finds those units for a batch of the rows. It may read the filters, so they stay until the cut units are stored.
    further: Callable[[pa.RecordBatch], Callable[[Units], np.ndarray]]
    filters: list[Broadcast]

    def release(self) -> None:
        """Free the filters, of which every executor keeps a copy on its disk."""
        for sent in self.filters:
            sent.destroy()


class Units(NamedTuple):
    """Neighbouring strings: hashes of core and whole, and the bytes from the first to the last one's end."""

    core: np.ndarray
    key: np.ndarray
    id: np.ndarray
    # Where the row that holds the unit starts in its document, and where the unit does.
    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    # The unit's place in the bytes at hand, and that of its anchor.
    place: np.ndarray
    anchor: np.ndarray

    def mark(self) -> np.ndarray:
        """Tells units apart that are equal but lie in different places."""
        return self.key ^ self.id.view(np.uint64) ^ (self.start.view(np.uint64) << np.uint64(7))


def runs(doc: int, offset: int, hasher: Hasher, length: int, piece: int) -> Units:
    """The strings of the hashed bytes in runs with a common anchor."""
    pieces = hasher.every(piece)
    low = np.uint64(_STRETCH - 1)
    # Minimum over all pieces of a string, by windows of doubling width; ties go left.
    least, width, wanted = (pieces & ~low) | np.arange(len(pieces), dtype=np.uint64), 1, length - piece + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:len(least) - (wanted - width)], least[wanted - width:])
    at = (least & low).view(np.int64)
    place = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    size = np.diff(np.append(place, len(at))) + length - 1
    return Units(pieces[at[place]], hasher.at(place, size), np.full(len(place), doc),
                 np.zeros(len(place), np.int64), place + offset, size, place, at[place])


def document_runs(batch: pa.RecordBatch, length: int, piece: int) -> Iterator[tuple[Hasher, Units]]:
    """Hashes and runs of each text, in stretches that together hold each of its strings once."""
    for doc, text in zip(batch["id"], batch["text"]):
        data = np.frombuffer(text.as_py(), np.uint8)
        for offset in range(0, len(data) - length + 1, _STRETCH - length + 1):
            hasher = Hasher(data[offset:offset + _STRETCH])
            yield hasher, runs(doc.as_py(), offset, hasher, length, piece)


def blocks(batch: pa.RecordBatch, length: int, block: int) -> Iterator[tuple[Hasher, Units]]:
    """The strings of many short texts in blocks, counted from each text's anchor."""
    step = _STRETCH // (2 * length)
    for first in range(0, batch.num_rows, step):
        part = batch.slice(first, step)
        texts = part["text"].to_pylist()
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        ends = np.cumsum(sizes)
        hasher = Hasher(np.frombuffer(b"".join(texts), np.uint8))
        strings = sizes - length + 1
        text = np.repeat(np.arange(len(texts)), strings)
        inside = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings)
        number = (part["anchor"].to_numpy()[text] - inside) // block
        lead = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (number[1:] != number[:-1])]))
        size = np.diff(np.append(lead, len(text))) + length - 1
        text, inside, number = text[lead], inside[lead], number[lead]
        begin = (ends - sizes)[text]
        anchor = begin + part["anchor"].to_numpy()[text]
        row = part["start"].to_numpy()[text]
        yield hasher, Units(hasher.at(anchor - number * block, length - block + 1), hasher.at(begin + inside, size),
                            part["id"].to_numpy()[text], row, row + inside, size, begin + inside, anchor)


def _hits(key_filter: bytes, keys: np.ndarray) -> np.ndarray:
    bits = np.frombuffer(key_filter, dtype=np.uint8)
    slot = keys & np.uint64(len(bits) * 8 - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _table(rows: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    columns = map(np.concatenate, zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names=names)


def mark_later(places: DataFrame) -> DataFrame:
    """``places`` with ``later``: whether the same ``key`` and ``second`` have an earlier place.

    A key that holds over a thousandth of all rows is looked up without moving them. There
    are fewer than a thousand such keys, so they can be sent to every task.
    """
    keys = ["key", "second"]
    firsts = places.groupBy(*keys).agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n"))
    common = F.col("n") > places.count() / 1000
    hot = F.broadcast(firsts.where(common))
    others = places.join(hot.select(*keys), keys, "left_anti").join(firsts.where(~common), keys)
    return (places.join(hot, keys).unionByName(others)
                  .withColumn("later", F.struct("id", "start") > F.col("first")).drop("first", "n"))


def compare_units(rows: DataFrame, cut: Callable[[pa.RecordBatch], Iterator[tuple[Hasher, Units]]],
                  filter_bits: int) -> Comparison:
    """Compares the units into which ``cut`` divides ``rows`` (``id``, ``start``, ``text`` and what ``cut`` reads).

    Places are given as ``id``, ``start`` and ``size``. What the tasks have to know of other
    rows are filters of ``filter_bits`` bits; a false hit costs a needless comparison. Joins
    replace them where over an eighth of the bits would be set.
    """
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := [(u.core, u.key) for _, u in cut(batch)]:
                yield _table(found, ["core", "key"])

    cores = materialize(
        rows.mapInArrow(contents, "core bigint, key bigint").groupBy("core")
            .agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
            .where("n > 1").select("core", "n", (F.col("low") != F.col("high")).alias("differ")), "cores")
    repeated, differing = cores.agg(F.count("*"), F.coalesce(F.sum(F.when(F.col("differ"), F.col("n"))), F.lit(0))).first()
    compare = _compare_by_joins if max(repeated, differing) > filter_bits // 8 else _compare_by_filters
    return compare(rows, cut, cores, filter_bits)


def _compared(places: DataFrame) -> DataFrame:
    """Places that repeat an earlier one, and, with their ``mark``, the first ones whose strings may."""
    mark = F.col("key").bitwiseXOR(F.col("id")).bitwiseXOR(F.shiftleft("start", 7))
    return materialize(mark_later(places).where("later OR differ")
                       .withColumn("mark", F.when(~F.col("later"), mark)).drop("key", "second", "differ", "later"),
                       "compared")


def _compare_by_filters(rows: DataFrame, cut: Callable, cores: DataFrame, filter_bits: int) -> Comparison:
    context = rows.sparkSession.sparkContext
    shared = context.broadcast((build_filter(cores, "core", filter_bits),
                                build_filter(cores.where("differ"), "core", filter_bits)))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, differ = shared.value
        for batch in batches:
            found = []
            for hasher, u in cut(batch):
                hit = _hits(repeated, u.core)
                found.append((u.key[hit], hasher.second(u.place[hit], u.size[hit]), u.id[hit], u.start[hit],
                              u.size[hit], _hits(differ, u.core[hit])))
            if found:
                yield _table(found, ["key", "second", "id", "start", "size", "differ"])

    compared = _compared(materialize(rows.mapInArrow(
        candidates, "key bigint, second bigint, id bigint, start bigint, size bigint, differ boolean"), "places"))
    undecided = context.broadcast(build_filter(compared, "mark", filter_bits))

    def further(batch: pa.RecordBatch) -> Callable[[Units], np.ndarray]:
        return lambda u: _hits(shared.value[1], u.core) & _hits(undecided.value, u.mark())

    return Comparison(compared.where("mark IS NULL").select("id", "start", "size"), rows, further, [shared, undecided])


def _compare_by_joins(rows: DataFrame, cut: Callable, cores: DataFrame, filter_bits: int) -> Comparison:
    names = ["core", "key", "second", "id", "row", "start", "size"]

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := [(u.core, u.key, hasher.second(u.place, u.size), u.id, u.row, u.start, u.size)
                         for hasher, u in cut(batch)]:
                yield _table(found, names)

    places = rows.mapInArrow(units, ", ".join(f"{name} bigint" for name in names))
    compared = _compared(materialize(places.join(cores.select("core", "differ"), "core").drop("core"), "places"))
    # A row's marks are fewer than its bytes.
    marks = (compared.where("mark IS NOT NULL").groupBy("id", F.col("row").alias("start"))
                     .agg(F.collect_list("mark").alias("marks")))

    def further(batch: pa.RecordBatch) -> Callable[[Units], np.ndarray]:
        wanted = np.sort(batch["marks"].flatten().to_numpy().view(np.uint64))

        def find(u: Units) -> np.ndarray:
            mark = u.mark()
            return wanted[np.minimum(np.searchsorted(wanted, mark), len(wanted) - 1)] == mark

        return find

    return Comparison(compared.where("mark IS NULL").select("id", "start", "size"),
                      rows.join(marks, ["id", "start"]), further, [])


def repeated_bytes(docs: DataFrame, length: int = 100, piece: int = 24, id_col: str = "doc_id",
                   text_col: str = "text", filter_bits: int = 1 << 27) -> DataFrame:
    """For each document the places whose strings of ``length`` bytes start earlier elsewhere.

    Returns the id, ``starts`` and ``sizes``: parallel arrays of byte ranges, which may
    overlap. Earlier means in a document with a smaller id, or before in the same one.
    Documents without such a place are not returned.

    Strings are longer than ``piece``, the size of an anchor, and than a block of 8. ``filter_bits``
    is a power of two. Null and short texts repeat nothing. Rows with a null id are left out.
    Rows that repeat an id are taken for one document.
    """
    limit_batches()
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.lit(0).cast("long").alias("start"),
        F.col(text_col).cast("binary").alias("text")).where(F.octet_length("text") >= length)

    def cut_text(batch: pa.RecordBatch) -> Iterator[tuple[Hasher, Units]]:
        return document_runs(batch, length, piece)

    def cut_run(batch: pa.RecordBatch) -> Iterator[tuple[Hasher, Units]]:
        return blocks(batch, length, _BLOCK)

    whole_runs = compare_units(rows, cut_text, filter_bits)

    run_differs = whole_runs.further

    def differing_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts, differs = [], [], run_differs(batch)
            for hasher, u in cut_text(batch):
                wanted = differs(u)
                place, size = u.place[wanted], u.size[wanted]
                found.append((u.id[wanted], u.start[wanted], u.anchor[wanted] - place))
                texts += [hasher.data[a:b].tobytes() for a, b in zip(place.tolist(), (place + size).tolist())]
            if texts:
                yield _table(found, ["id", "start", "anchor"]).append_column("text", pa.array(texts, pa.binary()))

    cut_runs = materialize(whole_runs.rows.mapInArrow(
        differing_runs, "id bigint, start bigint, anchor bigint, text binary"), "runs")
    whole_runs.release()
    whole_blocks = compare_units(cut_runs, cut_run, filter_bits)
    block_differs = whole_blocks.further

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differs = block_differs(batch)
            for hasher, u in cut_run(batch):
                wanted = differs(u)
                n = u.size[wanted] - length + 1
                inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                place = np.repeat(u.place[wanted], n) + inside
                yield _table([(hasher.at(place, length), hasher.second(place, length), np.repeat(u.id[wanted], n),
                               np.repeat(u.start[wanted], n) + inside)], ["key", "second", "id", "start"])

    singles = materialize(whole_blocks.rows.mapInArrow(
        strings, "key bigint, second bigint, id bigint, start bigint"), "strings")
    whole_blocks.release()
    repeats = whole_runs.repeats.unionByName(whole_blocks.repeats).unionByName(
        mark_later(singles).where("later").select("id", "start", F.lit(length).cast("long").alias("size")))
    return (repeats.groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("place"))
                   .select(F.col("id").alias(id_col), F.col("place.start").alias("starts"),
                           F.col("place.size").alias("sizes")))


def without_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each document's text without the bytes that ``repeated_bytes`` finds.

    Returns the id, ``kept`` (the remaining bytes in a row, which may end inside a
    character), ``n_bytes`` of the text, ``n_removed`` and ``n_spans``, the number of
    removed ranges after joining those that touch. Null counts as empty.
    """
    @F.arrow_udf("struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>")
    def cut(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
        kept, counts = [], []
        for text, start, size in zip(texts, starts, sizes):
            data = text.as_py() or b""
            if not start.is_valid:
                kept.append(data)
                counts.append((len(data), 0, 0))
                continue
            first = start.values.to_numpy()
            edges = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(edges, np.minimum(first, len(data)), 1)
            np.add.at(edges, np.minimum(first + size.values.to_numpy(), len(data)), -1)
            removed = np.cumsum(edges[:-1]) > 0
            kept.append(np.frombuffer(data, dtype=np.uint8)[~removed].tobytes())
            begins = np.count_nonzero(removed[1:] & ~removed[:-1]) + int(removed[:1].sum())
            counts.append((len(data), int(removed.sum()), begins))
        columns = [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts))]
        return pa.StructArray.from_arrays(columns, ["kept", "n_bytes", "n_removed", "n_spans"])

    found = repeated_bytes(docs, length, id_col=id_col, text_col=text_col)
    texts = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).cast("binary").alias("__text"))
    return (texts.join(found, id_col, "left")
                 .select(id_col, cut("__text", "starts", "sizes").alias("result")).select(id_col, "result.*"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier text, and the digest of the rest."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
