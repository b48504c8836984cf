"""License statements, contained test items, quality and language model scores."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesengine.llm.decontaminate import contained_items
from salesengine.llm.language_model import DEPTH, text_scores
from salesengine.llm.licenses import Intervals, LicenseScanner, license_scan, license_scanner, signature_rules
from salesengine.llm.quality import fit_quality, quality_score
from salesengine.session import materialize
from tests.llm.builders import ODD, documents, words


@pytest.mark.parametrize("text, labels", [
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
    ("the GNU Affero General Public License, version 3", ["agpl"]),
    ("GNU Lesser General Public License v3", ["lgpl"]),
    ("SPDX-License-Identifier: MPL-2.0", ["mpl"]),
    ("Released under the MIT License. Apache License 2.0", ["mit", "apache"]),
    ("an apache helicopter licensed to nobody, mit Lizenz", []),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", ["mit"]),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee "
     "is hereby granted, provided that", ["isc"]),
    ("Copyright (c) A. All rights reserved.\nRedistribution and use in source and binary forms", ["bsd"]),
    ("Copyright (c) A. All rights reserved.", ["proprietary"]),
    ("license: MIT", ["mit"]),
    ('"license": "ISC"', ["isc"]),
    ("License: Apache-2.0", ["apache"]),
    ("BSD-3-Clause", ["bsd"]),
    ("He lost his license. MIT students run Apache 2.0 servers", []),
])
def test_license_labels(text, labels):
    assert [d.label for d in LicenseScanner().scan(text.encode())[2]] == labels


def test_license_places(spark):
    assert len(signature_rules()) > 300
    rows = [*ODD, (30, "The MIT\n\nLicense; mit-license! permit license")]
    got = {r.doc_id: r for r in license_scan(documents(spark, rows)).collect()}
    assert [(d.label, d.first, d.last) for d in got[30].base] == [("mit", 1, 2), ("mit", 3, 4)]
    assert got[30].n_words == 7 and got[1].n_words == 0 and got[7].n_words == 30_000
    assert license_scan(documents(spark, [])).count() == 0


def test_contained_items(spark):
    item = words(50, 40).split()
    long = words(51, 30_000).split()
    changed = item[:20] + ["other"] + item[21:]  # 5 of 36 shingles differ
    broken = item[:10] + ["x"] + item[11:20] + ["y"] + item[21:]
    rows = [*ODD, (40, " ".join(long[:9000] + item + long[9000:])), (41, " ".join(changed).upper()),
            (42, " ".join(broken)), (43, " ".join(long)), (44, "- ".join(words(52, 6).split()))]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, words(52, 6)), (4, words(52, 6))],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.containment, 3) for r in contained_items(documents(spark, rows), items).collect()}
    assert got == {(40, 1): 1.0, (41, 1): round(31 / 36, 3), (44, 4): 1.0}
    assert contained_items(documents(spark, ODD), items.limit(0)).count() == 0
    assert contained_items(documents(spark, []), items).count() == 0


def test_items_of_any_length_equal_brute_force(spark):
    pick = random.Random(12)
    items = ["one", "One two", "a b c", "a b, c d", "a b c d e", "東京は日本", "今日は良い天気です", "", None, "!?", words(3, 9)]
    parts = ["one", "two", "a", "b", "c", "d", "e", "東京は日本の首都", "今日は良い天気です。", words(3, 9), words(4, 30)]
    docs = [(i, " ".join(pick.choice(parts) for _ in range(pick.randint(0, 12)))) for i in range(150)]

    def cut(text: str | None) -> list[str]:
        return re.findall("[\u3040-\u30ff\u3400-\u9fff]|[a-z0-9]+", (text or "").lower())

    def grams(found: list[str], n: int) -> set[tuple[str, ...]]:
        return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)}

    want = set()
    for item_id, item in enumerate(items):
        n = min(5, len(cut(item)))
        own = grams(cut(item), n) if n else set()
        want |= {(i, item_id) for i, text in docs if own and len(own & grams(cut(text), n)) >= 0.8 * len(own)}
    table = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = contained_items(documents(spark, docs), table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len({i for _, i in want}) == 6


def test_texts_are_searched_once(spark):
    # Made-up texts, stored so that the plan has one scan of them.
    table = materialize(documents(spark, [(1, words(1, 50))]).select("doc_id", "text"))
    found = contained_items(table, table.select(F.col("doc_id").alias("item_id"), "text"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("possible(") == 1


def test_many_license_names_take_linear_time():
    scanner = license_scanner()
    text = b"released under the mit license and the apache license 2.0. " * 4000
    started = time.process_time()
    _, base, found = scanner.scan(text)
    assert len(base) == 8000 and len(found) >= 8000 and time.process_time() - started < 3
    assert [d.first for d in base if d.label == "mit"][:2] == [3, 14]


def test_intervals_equal_comparing_all():
    pick, kept, taken = random.Random(5), Intervals(), []
    for _ in range(2000):
        a = pick.randrange(300)
        b = a + pick.randrange(1, 30)
        free = not any(c <= a and b <= d for c, d in taken)
        assert kept.add(a, b) == free
        taken += [(a, b)] * free


def test_quality_on_held_out_texts(spark):
    # Made-up junk: the words of a text in capitals with marks between them.
    texts = [(i, words(i, 80) if i % 2 else " !! ".join(words(i, 80).upper().split())) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = fit_quality(documents(spark, [*texts, *ODD]), labels)
    scored = documents(spark, [*texts[400:], *ODD]).select("doc_id", quality_score(model, F.col("text")).alias("p"))
    got = {r.doc_id: r.p for r in scored.collect()}
    right = sum((got[i] >= 0.5) == bool(i % 2) for i, _ in texts[400:])
    assert right >= 196 and all(0 <= p <= 1 for p in got.values())
    blank = fit_quality(documents(spark, texts), labels.limit(0))
    assert documents(spark, ODD).select(quality_score(blank, F.col("text")).alias("p")).distinct().collect()[0].p == 0.5


def tree_probability(training: list[bytes], text: bytes) -> float:
    """log10 probability of a text by a context tree kept in dictionaries, one decision at a time."""
    counts = defaultdict(Counter)
    for t in training:
        for context, node, bit in decisions(t):
            for depth in range(DEPTH + 1):
                counts[context[DEPTH - depth:], node][bit] += 1

    def estimate(key) -> float:
        a, b = counts[key][0], counts[key][1]
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    children = defaultdict(set)
    for context, node in [*counts]:
        if context:
            children[context[1:], node].add(context)
    mixed = {}
    for context, node in sorted([*counts], key=lambda k: -len(k[0])):
        own = estimate((context, node))
        if len(context) == DEPTH:
            mixed[context, node] = own
        else:
            below = sum(mixed[c, node] for c in children[context, node])
            mixed[context, node] = math.log(.5 * math.exp(own) + .5 * math.exp(below))
    total = 0.0
    for context, node, bit in decisions(text):
        chance = None
        for depth in range(DEPTH, -1, -1):
            key = context[DEPTH - depth:], node
            seen = counts.get(key, Counter())
            own = (seen[bit] + .5) / (seen[0] + seen[1] + 1)
            leaf = .5 * math.exp(estimate(key) - mixed[key]) if key in mixed else .5
            chance = own if chance is None else leaf * own + (1 - leaf) * chance
        total += math.log10(chance)
    return total


def decisions(text: bytes):
    data = bytes(DEPTH) + text + b"\0"
    for i in range(DEPTH, len(data)):
        for place in range(8):
            yield data[i - DEPTH:i], (1 << place) | (data[i] >> (8 - place)), (data[i] >> (7 - place)) & 1


@pytest.mark.parametrize(("frequent", "share"), [(3, 1), (100_000, 0.05), (100_000, 0)])
def test_scores_equal_a_plain_context_tree(spark, frequent, share):
    rows = [(1, "abra cadabra"), (2, "Abra"), (3, None), (4, "abba ñ"), (5, "cadab x"), (5, "cadab x"), (6, "")]
    frame = documents(spark, rows)
    got = text_scores(frame, "doc_id < 5", frequent_keys=frequent, frequent_words=frequent,
                      context_share=share).collect()
    training = [(t or "").encode() for i, t in rows if i < 5]
    count = Counter(w for t in training for w in [*t.lower().split(), b" "])
    total, unit = sum(count.values()), sum(count.values()) + 0.1 * (len(count) + 1)
    assert len(got) == len(rows)
    for r in got:
        text = (dict(rows)[r.doc_id] or "").encode()
        tokens = [*text.lower().split(), b" "]
        assert r.score == pytest.approx(tree_probability(training, text), abs=1e-6)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 0.1) / unit) for w in tokens))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in count for w in tokens), total)


def test_score_of_a_row_without_a_training_condition(spark):
    got = {r.doc_id: r for r in text_scores(documents(spark, [(1, "abra"), (None, "quiz")]), "doc_id < 5").collect()}
    assert got[None].training is False
    assert got[None].score == pytest.approx(tree_probability([b"abra"], b"quiz"), abs=1e-6)


def test_scores_of_odd_rows(spark):
    assert text_scores(documents(spark, ODD), "doc_id < 0").count() == len(ODD)
    assert text_scores(documents(spark, []), "true").count() == 0
