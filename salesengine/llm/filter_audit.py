"""How text filters act on each other, in every order in which they can be applied.

Each document passes or fails each filter. The documents of a part of the corpus are
counted by their combination of outcomes, which gives a tensor with two places, pass and
fail, along the axis of each filter. Any question about a filter at any step of any order
is then a contraction: an axis counts its passes, its fails or all, whatever the number
of documents behind it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesengine.llm.batches import limit_batches
from salesengine.session import materialize
from salesengine.sources.tables import read_table

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
# Bytes of UTF-8 that continue a character.
_CONTINUED = bytes(range(0x80, 0xC0))

#: Filters that look at a text alone, in the order of their bits; copies are found across the table.
TEXT_FILTERS = "ABCD"
COPY_FILTER = "E"
MEASURES = ["n", "good", "toxic"]
RESULTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)


def failed_filters(text: bytes) -> int:
    """The filters that a text fails, as bits.

    1: fewer than 200 words; 2: under half of the words are distinct; 4: more than 2% of the
    characters are capitals A-Z; 8: it holds one of ``#$%&*|``. Words stand between ASCII
    white space. An empty text fails the first filter only.
    """
    words = text.split()
    characters = len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < 200) | (2 * len(set(words)) < len(words)) << 1
            | (100 * capitals > 2 * characters) << 2 | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


@lru_cache(maxsize=4)
def steps(filters: str) -> tuple[list[tuple[str, int]], np.ndarray]:
    """Every order with its steps, and what each of four questions takes along each axis.

    The questions are what a step keeps, what it removes, what fails its filter, and what
    fails no other. The array is indexed by question, step, filter and outcome.
    """
    names, taken = [], []
    for order in permutations(range(len(filters))):
        for step, own in enumerate(order):
            names.append(("".join(filters[f] for f in order), step + 1))
            before = order[:step]
            taken.append([[_PASS if f in (*before, own) else _ALL for f in range(len(filters))],
                          [_FAIL if f == own else _PASS if f in before else _ALL for f in range(len(filters))],
                          [_FAIL if f == own else _ALL for f in range(len(filters))],
                          [_FAIL if f == own else _PASS for f in range(len(filters))]])
    return names, np.array(taken, dtype=np.int64).transpose(1, 0, 2, 3)


def interactions(counts: np.ndarray, filters: str) -> np.ndarray:
    """``RESULTS`` of every step of every order, for tensors of counts.

    ``counts`` is indexed by part, measure (see ``MEASURES``) and the outcome of each filter.
    The result is indexed by part, step and result.
    """
    names, taken = steps(filters)
    axes = ascii_lowercase[:len(filters)]
    # P: part, M: measure, Q: question, S: step; small letters are the filters' outcomes.
    formula = f"PM{axes},{','.join('QS' + a for a in axes)}->QPSM"
    kept, removed, failing, alone = np.einsum(formula, counts, *taken.transpose(2, 0, 1, 3), optimize="greedy")
    every, good, toxic = range(3)
    own = np.array([filters.index(order[step - 1]) for order, step in names])
    total = np.zeros((len(counts), len(filters)), dtype=np.int64)
    np.add.at(total, (slice(None), own), removed[:, :, every])
    return np.stack([kept[:, :, every], removed[:, :, every], failing[:, :, every] - removed[:, :, every],
                     alone[:, :, every], removed[:, :, good], removed[:, :, toxic], total[:, own]], axis=2)


def outcome_counts(docs: DataFrame, labels: DataFrame, part: Column, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Documents by ``part`` and ``cell``, the bits of the filters they fail, with ``MEASURES``.

    The highest bit marks copies: texts that a smaller id has as well, anywhere in the
    table. Copies share all outcomes that depend on the text, so it is enough to find the
    first of each group and to count the others by subtraction; no group of copies is ever
    brought together. ``good`` and ``toxic`` count documents labelled ``quality`` 1 and ``toxic`` 1.

    Null texts are empty ones. A row without an id is no copy and has none. Rows that share
    the smallest id of their text are all originals. Labels that repeat an id count once.
    """
    limit_batches()

    @F.arrow_udf("int")
    def failed(texts: pa.Array) -> pa.Array:
        return pa.array([failed_filters(t.as_py()) for t in texts], pa.int32())

    text = F.coalesce(text_col, F.lit("")).cast("binary")
    marked = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    facts = docs.select(F.col(id_col).alias("id"), part.alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                        failed(text).alias("cell"))
    facts = materialize(facts.join(marked, "id", "left").select(
        *facts.columns, F.lit(1).alias("n"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]), "outcomes")

    def counted(rows: DataFrame, cell: Column, sign: int) -> DataFrame:
        return rows.groupBy("part", cell.alias("cell")).agg(*[(sign * F.sum(m)).alias(m) for m in MEASURES])

    copy = F.lit(1 << len(TEXT_FILTERS))
    same_id = facts.where("id IS NOT NULL").groupBy("digest", "id").agg(
        F.min("cell").alias("cell"), F.collect_list(F.struct("part", *MEASURES)).alias("rows"))
    first = same_id.groupBy("digest").agg(F.min_by(F.struct("cell", "rows"), "id").alias("first"))
    originals = (first.select("first.cell", F.inline("first.rows"))
                      .unionByName(facts.where("id IS NULL").select("cell", "part", *MEASURES)))
    originals = materialize(counted(originals, F.col("cell"), 1), "originals")
    return (counted(facts, F.col("cell").bitwiseOR(copy), 1)
            .unionByName(originals)
            .unionByName(originals.select("part", F.col("cell").bitwiseOR(copy).alias("cell"),
                                          *[(-F.col(m)).alias(m) for m in MEASURES]))
            .groupBy("part", "cell").agg(*[F.sum(m).alias(m) for m in MEASURES]))


def filter_interactions(counts: DataFrame, filters: str) -> DataFrame:
    """What each filter does at each step of each order, for each part.

    ``counts`` has ``part``, ``cell`` (bit i is set if filter i fails) and ``MEASURES``.
    Returns ``part``, ``filter_order``, ``step`` and ``RESULTS``: documents kept after the step,
    removed by it, failing its filter but removed before, failing no other filter, good and
    toxic ones removed by it, and what the filter removes over all orders together. Steps
    without any document are returned with zeros; a part without documents is not known.
    """
    cells = 1 << len(filters)
    names, _ = steps(filters)
    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
                        *[(r, pa.int64()) for r in RESULTS]])

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, numbers = pa.array([o for o, _ in names]), pa.array([s for _, s in names], pa.int32())
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.zeros((len(MEASURES), cells), dtype=np.int64)
                for entry in row["cells"]:
                    counts[:, entry["cell"]] = [entry[m] for m in MEASURES]
                # The first axis of the reshaped counts is the highest bit.
                tensor = counts.reshape(1, len(MEASURES), *[2] * len(filters))
                tensor = tensor.transpose(0, 1, *range(len(filters) + 1, 1, -1))
                found = interactions(tensor, filters)[0]
                part = pa.array([row["part"]] * len(names), pa.string())
                yield pa.RecordBatch.from_arrays([part, orders, numbers, *map(pa.array, found.T)], schema=schema)

    kinds = {"part": "string", "filter_order": "string", "step": "int", **dict.fromkeys(RESULTS, "bigint")}
    return (counts.groupBy("part").agg(F.collect_list(F.struct("cell", *MEASURES)).alias("cells"))
                  .mapInArrow(contract, ", ".join(f"{name} {kind}" for name, kind in kinds.items())))


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interactions of five text filters within each source of the documents."""
    counts = outcome_counts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                            F.coalesce("source", F.lit("")))
    return filter_interactions(counts, TEXT_FILTERS + COPY_FILTER)
