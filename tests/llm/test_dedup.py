"""Exact and near duplicates, components and repeated passages against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesengine.llm import repeats
from salesengine.llm.components import connected_components
from salesengine.llm.exact_dedup import duplicate_groups
from salesengine.llm.repeats import Hasher, mark_later, repeated_bytes, without_repeats
from salesengine.llm.simhash import fingerprint, near_duplicates, near_links
from tests.llm.builders import ODD, documents, words


def test_exact_groups(spark):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in duplicate_groups(documents(spark, ODD)).collect()}
    groups = defaultdict(list)
    for i, text in ODD:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i))
    want = set()
    for rows in groups.values():
        keep = min(rows)[2]
        want |= {(i, keep, len(rows), i == keep) for *_, i in rows}
    assert got == want


def test_exact_groups_when_the_filter_is_full(spark):
    rows = [(i, f"text {i // 2}") for i in range(2000)]
    got = duplicate_groups(documents(spark, rows), filter_bits=32768).where("group_size = 2 AND NOT kept")
    assert got.count() == 1000


def closest(prints: list[int], distance: int) -> set[tuple[int, int]]:
    return {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_links_lose_no_pair(spark, distance):
    pick = random.Random(distance)
    prints = set()
    for _ in range(12):
        center = pick.getrandbits(64)
        for flips in range(6):
            value = center
            for bit in pick.sample(range(64), flips):
                value ^= 1 << bit
            prints.add(value - (1 << 64) if value >> 63 else value)
    table = spark.createDataFrame([(p,) for p in prints], "bits long")
    got = {tuple(r) for r in near_links(table, distance).collect()}
    assert got == closest(sorted(prints), distance)


def test_near_duplicates(spark):
    text = words(5, 400).split()
    near = " ".join(text[:200] + ["changed"] + text[201:])
    rows = [*ODD, (20, " ".join(text)), (21, near), (22, words(6, 400))]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, rows)).collect()}
    prints = {i: fingerprint((t or "").encode(), 3) for i, t in rows}
    assert {i: r.bits for i, r in got.items()} == prints
    assert got[2].component_id == 1 and got[3].component_id == 1 and got[9].component_id == 8
    linked = (prints[20] ^ prints[21]) & (2**64 - 1)
    assert (got[21].component_id == 20) == (linked.bit_count() <= 3)
    assert got[22].component_id == 22


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (7, 6), (200, 199)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 199: 199, 200: 199}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_force(rows: list[tuple[int, bytes]], length: int) -> dict[int, bytes]:
    seen, out = set(), {}
    for i, data in sorted(rows):
        removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            string = data[start:start + length]
            if string in seen:
                removed[start:start + length] = b"\1" * length
            seen.add(string)
        out[i] = bytes(b for b, gone in zip(data, removed) if not gone)
    return out


def repeating_texts() -> list[str]:
    pick = random.Random(3)
    passages = [words(s, 30) for s in range(6)]
    texts = ["", "ab" * 300, "x" * 500, "ñ" * 150, words(1, 4000)]
    for n in range(60):
        parts = [words(100 + n, pick.randint(0, 40)) for _ in range(2)]
        cut = pick.choice(passages)
        texts.append(parts[0] + cut[pick.randint(0, 40):len(cut) - pick.randint(0, 40)] + pick.choice(parts))
    return texts


def test_repeats_equal_brute_force(spark):
    rows = [*enumerate(repeating_texts())]
    got = {r.doc_id: r for r in without_repeats(documents(spark, [*rows, (900, None)])).collect()}
    want = brute_force([(i, t.encode()) for i, t in rows], 100)
    assert {i: bytes(r.kept) for i, r in got.items()} == {**want, 900: b""}
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in got.values())
    assert got[2].n_spans == 1


def test_full_filters_neither_change_repeats_nor_compare_every_string(spark, monkeypatch):
    rows = [*enumerate(repeating_texts()), *((100 + n, words(200 + n % 900, 60)) for n in range(1000))]
    sizes, stored = {}, repeats.materialize

    def counted(df, name):
        out = stored(df, name)
        sizes.setdefault(name, []).append(out.count())
        return out

    def marked(filter_bits: int) -> dict[int, set[int]]:
        found = repeated_bytes(documents(spark, rows), filter_bits=filter_bits).collect()
        return {r.doc_id: {i for a, n in zip(r.starts, r.sizes) for i in range(a, a + n)} for r in found}

    by_filters = marked(1 << 27)
    monkeypatch.setattr(repeats, "materialize", counted)
    monkeypatch.setattr(repeats, "_compare_by_filters", None)
    assert marked(32) == by_filters
    assert sizes["strings"][0] < sum(len(text) for _, text in rows) / 20


def test_strings_that_only_look_alike_stay(spark):
    # The Thue-Morse sequence and its opposite have equal hashes modulo powers of two, whatever the base.
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    one, other = ("".join(pair[b] for b in bits) for pair in ("ab", "ba"))
    hashes = [Hasher(np.frombuffer(t.encode(), np.uint8)).every(1024)[0] for t in (one, other)]
    assert hashes[0] == hashes[1]
    got = {r.doc_id: r.n_removed for r in without_repeats(documents(spark, [(1, one), (2, other), (3, one)]), 1024).collect()}
    assert got == {1: 0, 2: 0, 3: 1024}


def test_later_places_of_common_and_rare_keys(spark):
    # Key 0 has a third of all rows; the others have two each.
    places = spark.range(6000).selectExpr("IF(id % 3 = 0, 0, 1 + id DIV 3) AS key", "0 AS second", "id", "id % 7 AS start")
    got = {r.id: r.later for r in mark_later(places).collect()}
    assert got == {i: i > 0 if i % 3 == 0 else i % 3 == 2 for i in range(6000)}


def test_repeats_of_no_rows_and_without_an_id(spark):
    assert repeated_bytes(documents(spark, [])).count() == 0
    rows = documents(spark, [(None, words(1, 60)), (3, words(1, 60))])
    assert without_repeats(rows).agg(F.sum("n_removed")).first()[0] == 0


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert duplicate_groups(empty).count() == 0
    assert near_duplicates(empty).count() == 0
