"""Tables replaced in one step, totals kept from load batches, CSV cleaning and published reports."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from salesengine.operators import reports
from salesengine.plans import sales_totals
from salesengine.plans.analysis import publish_sales_reports
from salesengine.schema import  RAW_SCHEMA
from salesengine.sources import versions
from tests.builders import sale


def test_versions(spark, tmp_path):
    path = f"{tmp_path}/table"
    with pytest.raises(FileNotFoundError):
        versions.current(spark, path)
    versions.publish(spark.range(3), path)
    with pytest.raises(Exception, match="id is required"):
        versions.publish(spark.range(5).selectExpr("IF(id = 4, NULL, id) AS id"), path, required=["id"])
    assert versions.latest(spark, path) == 1 and versions.current(spark, path).count() == 3
    # A version may be made from the one that it replaces, and from nothing.
    assert versions.publish(versions.current(spark, path).where("id > 0"), path).count() == 2
    assert versions.publish(spark.range(0), path).count() == 0
    with pytest.raises(FileExistsError):
        versions.commit(spark, path, 3)


def feed_row(values: tuple) -> tuple:
    return (*[None if v is None else str(v) for v in values], "made-up.csv", 1)


def recount(rows: list[tuple]) -> dict[tuple, tuple]:
    """Totals from scratch: the latest row of each sale, summed."""
    latest: dict[str, tuple] = {}
    for row in rows:
        if row[0] not in latest or row[15] > latest[row[0]][15]:
            latest[row[0]] = row
    out: dict[tuple, list] = {}
    for r in latest.values():
        out.setdefault((r[7], r[5], r[2], r[3]), []).append((r[11], r[13]))

    def total(values: list) -> float | None:
        known = [v for v in values if v is not None]
        return round(sum(known), 2) if known else None

    return {k: (len(v), total([u for u, _ in v]), total([m for _, m in v])) for k, v in out.items()}


def test_totals_equal_a_recount_after_every_step(spark, tmp_path):
    pick, rows, store = random.Random(6), [], f"{tmp_path}/totals"

    def got() -> dict[tuple, tuple]:
        return {(r.region, r.drug_name, r.year, r.month): (r.transactions, r.units, r.revenue)
                for r in sales_totals.totals(spark, store).collect()}

    assert got() == {}
    for batch in range(5):
        # Made-up sales, of which many come again with another region, drug or amount.
        arrived = [(*sale(f"S{pick.randrange(40)}", region=pick.choice(["North", None]), drug_name=pick.choice("AB"),
                          units_sold=pick.choice([None, 5.0, 7.0]), revenue=pick.choice([0.1, 0.2, 19.99])),
                    dt.datetime(2021, 1, 1) + dt.timedelta(minutes=pick.randrange(10**6)), batch) for _ in range(25)]
        rows += arrived
        frame = spark.createDataFrame([*arrived, arrived[0]], RAW_SCHEMA)
        if batch == 2:
            # A step that stopped before it was published leaves only files.
            frame.limit(3).write.parquet(f"{store}/sales/step=3")
        sales_totals.take_in(spark, frame, store)
        assert got() == recount(rows)
        if batch == 3:
            sales_totals.take_in(spark, frame, store)
            assert got() == recount(rows)


def test_refresh_goes_on_where_it_stopped(spark, tmp_path):
    rows = [(*sale(f"S{i}"), dt.datetime(2021, 1, 1 + i), i) for i in range(7)]
    store = f"{tmp_path}/totals"
    sales_totals.refresh(spark, spark.createDataFrame(rows[:4], RAW_SCHEMA), store, batches_per_step=3)
    assert versions.latest(spark, store) == 2
    for _ in range(2):
        result = sales_totals.refresh(spark, spark.createDataFrame(rows, RAW_SCHEMA), store, batches_per_step=3)
        assert versions.latest(spark, store) == 3 and result.first().transactions == 7


def test_steps_of_a_long_backlog_grow_with_the_store(spark, tmp_path):
    # Made up: every fifth batch brings a sale again, in another region.
    rows = [(*sale(f"S{i - i % 5 // 4 * 4}", region="NS"[i % 5 // 4]), dt.datetime(2021, 1, 1) + dt.timedelta(days=i), i) for i in range(40)]
    store = f"{tmp_path}/totals"
    result = sales_totals.refresh(spark, spark.createDataFrame(rows, RAW_SCHEMA), store, batches_per_step=3)
    # 3, 3, 6, 12 and the last 16 batches
    assert versions.latest(spark, store) == 5
    assert {(r.region, r.drug_name, r.year, r.month): (r.transactions, r.units, r.revenue) for r in result.collect()} == recount(rows)
