"""Typed names against brute-force edit distances, and the prescription views built on them."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesengine.operators import matching, prescriptions
from salesengine.plans import jobs
from tests.conftest import data_dir


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(text: str, names: set[str]):
    found = defaultdict(list)
    for name in names:
        found[edit_distance(" ".join(text.lower().split()), " ".join(name.lower().split()))].append(name)
    best = min(found, default=9)
    if best > 2:
        return None, 0, None
    return best, len(found[best]), found[best][0] if len(found[best]) == 1 else None


def test_equals_brute_force(spark):
    # Made up: short alphabets give many near names; long ones differ beyond the start that is varied.
    draw = np.random.default_rng(5)
    names = {"".join(draw.choice(list("abé "), draw.integers(1, 8))) for _ in range(60)} | {"x" * 40, "ab" * 20, "ab" * 19 + "c"}
    typed = [*{"".join(draw.choice(list("abé "), draw.integers(1, 9))) for _ in range(150)},
             "", "x" * 39, "x" * 19 + "y" + "x" * 20, "X" * 38 + "yz", "ab" * 19, "ba" * 20, "x" * 400, None]
    rows = spark.createDataFrame([("drug", t) for t in typed * 2], "kind string, typed string")
    master = spark.createDataFrame([("drug", n) for n in names] + [("rep", "aaaa"), ("drug", None)], "kind string, name string")
    got = {r.typed: (r.rows, r.distance, r.candidates, r.master_name) for r in matching.match_names(rows, master).collect()}
    assert got == {t: (2, *nearest(t, names)) for t in typed if t is not None}


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_names_of_all_tables(spark, table_set):
    got = jobs.match_typed_names(spark, data_dir(table_set)).toPandas()
    assert not got.duplicated(["kind", "typed"]).any()
    table = {name: spark.read.parquet(f"{data_dir(table_set)}/{name}.parquet").toPandas()
             for name in ("drug_catalog", "rep_roster", "rx_feed", "rx_fills")}
    names = {"drug": set(table["drug_catalog"].drug_name), "rep": set(table["rep_roster"].rep_name)}
    assert got.rows.sum() == sum(table[t][c].notna().sum() for t, c in (
        ("rx_feed", "drug_name"), ("rx_feed", "rep_name"), ("rx_fills", "drug_text"), ("rx_fills", "rep_text")))
    for r in got.itertuples():
        distance = None if np.isnan(r.distance) else r.distance
        assert (distance, r.candidates, r.master_name) == nearest(r.typed, names[r.kind])


def fills_frame(spark, rows):
    return spark.createDataFrame([(i, p, dt.date.fromisoformat(day), drug, region) for i, p, day, drug, region in rows],
                                 "rx_id long, patient_id long, filled_on date, drug_text string, region string")


@pytest.fixture
def known(spark):
    # Made up: patient 1 pauses, patient 2 starts with two prescriptions on one day, one row is a copy.
    fills = fills_frame(spark, [
        (1, 1, "2021-01-05", "Alphadol", "N"), (2, 1, "2021-08-01", "alphadoll", "S"), (3, 2, "2021-02-01", "Alphadol", "N"),
        (4, 2, "2021-02-01", "Alpadol", "N"), (4, 2, "2021-02-01", "Alpadol", "N"), (5, 2, "2021-02-09", "Betanor", "N"),
        (6, 3, "2021-10-01", "Betanor", "N"), (7, 3, "2021-10-01", "unknown", "N")])
    catalog = spark.createDataFrame([("Alphadol", "A"), ("Betanor", "A")], "drug_name string, drug_class string")
    return prescriptions.with_drug(fills, catalog)


def test_a_prescription_counts_once(known):
    assert known.count() == 7
    assert [r.rx_id for r in known.where("drug_name IS NULL").collect()] == [7]


def test_trend(known):
    got = {(r.region, r.drug_name, r.month): (r.total_rx, r.new_rx, r.refill_rx, r.share_pct)
           for r in prescriptions.prescription_trend(known.where("drug_name IS NOT NULL")).collect()}
    assert got == {("N", "Alphadol", 1): (1, 1, 0, 100), ("N", "Alphadol", 2): (2, 2, 0, 200 / 3),
                   ("N", "Betanor", 2): (1, 1, 0, 100 / 3), ("S", "Alphadol", 8): (1, 0, 1, 100),
                   ("N", "Betanor", 10): (1, 1, 0, 100)}


def test_retention(known):
    got = [(r.drug_name, r.start_quarter, r.quarters_later, r.new_patients, r.active_patients, r.retained_pct) for r in
           prescriptions.patient_retention(known.where("drug_name IS NOT NULL")).orderBy("drug_name", "start_quarter", "quarters_later").collect()]
    assert got == [("Alphadol", "Q1", 0, 2, 2, 100), ("Alphadol", "Q1", 1, 2, 0, 0), ("Alphadol", "Q1", 2, 2, 1, 50),
                   ("Alphadol", "Q1", 3, 2, 0, 0), ("Betanor", "Q1", 0, 1, 1, 100), ("Betanor", "Q1", 1, 1, 0, 0),
                   ("Betanor", "Q1", 2, 1, 0, 0), ("Betanor", "Q1", 3, 1, 0, 0), ("Betanor", "Q4", 0, 1, 1, 100)]


def test_no_prescriptions(known):
    none = known.limit(0)
    assert prescriptions.prescription_trend(none).isEmpty() and prescriptions.patient_retention(none).isEmpty()


def test_unmatched_prescriptions_are_stored_apart(spark, tmp_path):
    folder = data_dir("sf0.001")
    kept = jobs.known_prescriptions(spark, folder, str(tmp_path))
    rejects = spark.read.parquet(f"{tmp_path}/rejects")
    total = spark.read.parquet(f"{folder}/rx_fills.parquet").agg(F.countDistinct("rx_id")).first()[0]
    assert kept.count() + rejects.count() == total and rejects.where("drug_name IS NOT NULL").isEmpty()
