"""Interactions of text filters against filtering row by row."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from salesengine.llm.filter_audit import RESULTS, audited_filters, filter_interactions, outcome_counts
from tests.llm.builders import ODD, documents, words


def failures(rows: list[tuple[int | None, str | None]]) -> list[set[str]]:
    smallest: dict[str, int] = {}
    for i, text in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    out = []
    for i, text in rows:
        text = text or ""
        found = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        out.append({name for name, failed in {
            "A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": i is not None and i > smallest[text]}.items() if failed})
    return out


def applied(rows, quality: dict, toxic: dict) -> dict[tuple[str, int], list[int]]:
    """Every order applied to the rows one filter after the other."""
    failed, out, total = failures(rows), {}, Counter()
    for order in permutations("ABCDE"):
        left = [*range(len(rows))]
        for step, name in enumerate(order, 1):
            gone = [r for r in left if name in failed[r]]
            left = [r for r in left if name not in failed[r]]
            total[name] += len(gone)
            out["".join(order), step] = [
                len(left), len(gone), sum(name in f for f in failed) - len(gone), sum(f == {name} for f in failed),
                sum(quality.get(rows[r][0]) == 1 for r in gone), sum(toxic.get(rows[r][0]) == 1 for r in gone)]
    return {key: [*value, total[key[0][key[1] - 1]]] for key, value in out.items()}


def made_up_rows() -> list[tuple[int | None, str | None]]:
    pick = random.Random(4)
    texts = [words(s, n) + end for s, n, end in [(1, 300, ""), (2, 250, " #"), (3, 50, " A%"), (4, 210, " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3)]]
    texts += ["same words " * 150, "Ä" * 49 + "A", "Ä" * 50 + "A"]
    return [*ODD, *((100 + n, pick.choice(texts)) for n in range(60)), (None, texts[0]), (None, texts[0])]


def test_audit_equals_filtering_row_by_row(spark, tmp_path):
    rows = made_up_rows()
    quality, toxic = {i: i % 2 for i in range(100, 140)}, {i: int(i % 3 == 0) for i in range(100, 140)}
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, quality[i], toxic[i]) for i in quality], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    got = audited_filters(spark, str(tmp_path)).collect()
    assert {r.part for r in got} == {"s"} and len(got) == 600
    assert {(r.filter_order, r.step): [r[c] for c in RESULTS] for r in got} == applied(rows, quality, toxic)


def test_parts_share_their_copies(spark):
    rows = documents(spark, [(1, "x"), (2, "x"), (3, "x")]).withColumn("source", F.expr("IF(doc_id = 2, NULL, 'b')"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = outcome_counts(rows, labels, F.coalesce("source", F.lit("")))
    # Failing the filter for short texts is bit 0, being a copy bit 4.
    assert {(r.part, r.cell, r.n) for r in counts.where("n > 0").collect()} == {("b", 1, 1), ("b", 17, 1), ("", 17, 1)}


def test_audit_of_no_rows_and_fewer_filters(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    empty = outcome_counts(documents(spark, []), labels, F.col("source"))
    assert filter_interactions(empty, "ABCDE").count() == 0
    # Filter Y removes two of three rows first, or one after X.
    counts = spark.createDataFrame([("p", 1, 1, 0, 0), ("p", 2, 1, 1, 0), ("p", 3, 1, 0, 1)],
                                   "part string, cell int, n long, good long, toxic long")
    got = {(r.filter_order, r.step): tuple(r[c] for c in RESULTS) for r in filter_interactions(counts, "XY").collect()}
    assert got == {("XY", 1): (1, 2, 0, 1, 0, 1, 3), ("XY", 2): (0, 1, 1, 1, 1, 0, 3),
                   ("YX", 1): (1, 2, 0, 1, 1, 1, 3), ("YX", 2): (0, 1, 1, 1, 0, 0, 3)}
