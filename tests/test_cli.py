"""The command-line runner writes a job's result where it is told."""

from __future__ import annotations

import os
import tempfile

from salesengine.__main__ import main
from tests.conftest import data_dir


def test_runner_writes_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="salesengine-cli-"), "region_sales")
    assert main(["region_sales", data_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[0] == "region" and written.count() > 0
