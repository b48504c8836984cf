"""The work folder of a session, where Spark's own settings name none."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import data_dir

RUN = """
from salesengine.plans import jobs
from salesengine.session import build_session, work_dir
spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "2"})
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert jobs.validate_clean(spark, %r).count() > 0
assert work_dir(spark) == work_dir(spark)
"""


def test_jobs_run_without_a_configured_checkpoint_folder(tmp_path):
    run = subprocess.run([sys.executable, "-c", RUN % data_dir("sf0.001")], capture_output=True, text=True,
                         env={**os.environ, "SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path)})
    assert run.returncode == 0, run.stderr[-2000:]
